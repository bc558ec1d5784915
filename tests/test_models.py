"""Staging, dimensions, the fact and the marts against their reference SQL."""

from __future__ import annotations

import uuid

import pytest
from farebox.operators.facts import fact_trips
from farebox.plans import models, models_sql
from tests.compare import assert_matches_sql

CASES = [
    ("stage_yellow_trips", models.stage_yellow_trips, models_sql.STAGED_YELLOW_SQL),
    ("stage_green_trips", models.stage_green_trips, models_sql.STAGED_GREEN_SQL),
    ("union_staged_trips", models.union_staged_trips, models_sql.STAGED_UNION_SQL),
    ("build_dim_zones", models.build_dim_zones, models_sql.DIM_ZONES_SQL),
    ("build_dim_time", models.build_dim_time, models_sql.DIM_TIME_SQL),
    ("build_fct_trips", models.build_fct_trips, models_sql.FACT_TRIPS_SQL),
    ("mart_zone_demand", models.mart_zone_demand, models_sql.MART_ZONE_DEMAND_SQL),
    ("mart_revenue", models.mart_revenue, models_sql.MART_REVENUE_SQL),
    ("mart_driver_performance", models.mart_driver_performance, models_sql.MART_DRIVER_PERFORMANCE_SQL),
    ("mart_demand_patterns", models.mart_demand_patterns, models_sql.MART_DEMAND_PATTERNS_SQL),
    ("mart_customer_behavior", models.mart_customer_behavior, models_sql.MART_CUSTOMER_BEHAVIOR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_build_all_models_counts(spark, sf001):
    assert_matches_sql(models.build_all_models(spark, sf001), sf001, models_sql.BUILD_ALL_MODELS_SQL)


def test_published_fact_is_reused_and_uncommitted_builds_are_ignored(spark, sf001):
    first = models.build_fct_trips(spark, sf001)
    root = models.published_fact_root(spark, sf001)
    latest = models._latest_complete_build(spark, root)
    build = latest.rstrip("/").rsplit("/", 1)[-1]
    assert f"/{build}/" in first.inputFiles()[0]
    # a stopped build: a folder without the commit marker
    spark.range(1).write.parquet(f"{root}/build-stopped-{uuid.uuid4().hex[:8]}/pickup_month=2024-01")
    assert models._latest_complete_build(spark, root) == latest
    assert f"/{build}/" in models.fact_table(spark, sf001).inputFiles()[0]
