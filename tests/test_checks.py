"""Data-quality jobs against their reference SQL, plus gate behaviour."""

from __future__ import annotations

import pytest

from farebox.operators import quality
from farebox.plans import checks, checks_sql
from tests.compare import assert_matches_sql

CASES = [
    ("quality_report", checks.quality_report, checks_sql.QUALITY_REPORT_SQL),
    ("staging_not_null_violations", checks.staging_not_null_violations, checks_sql.STAGING_NOT_NULL_VIOLATIONS_SQL),
    ("fct_trip_id_duplicates", checks.fct_trip_id_duplicates, checks_sql.FCT_TRIP_ID_DUPLICATES_SQL),
    ("accepted_values_violations", checks.accepted_values_violations, checks_sql.ACCEPTED_VALUES_VIOLATIONS_SQL),
    ("zone_relationship_violations", checks.zone_relationship_violations, checks_sql.ZONE_RELATIONSHIP_VIOLATIONS_SQL),
    ("total_reconciles_violations", checks.total_reconciles_violations, checks_sql.TOTAL_RECONCILES_VIOLATIONS_SQL),
    ("positive_revenue_violations", checks.positive_revenue_violations, checks_sql.POSITIVE_REVENUE_VIOLATIONS_SQL),
    ("green_airport_violations", checks.green_airport_violations, checks_sql.GREEN_AIRPORT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_report_has_35_checks_and_layers(spark, sf001):
    report = checks.quality_report(spark, sf001)
    rows = report.collect()
    assert len(rows) == 35
    assert {r.layer for r in rows} == {"staging", "fact", "business"}
    staging_only = checks.quality_report(spark, sf001, layer="staging").collect()
    assert len(staging_only) == 24 and {r.layer for r in staging_only} == {"staging"}


def test_gate_fails_on_dirty_data(spark, sf001):
    with pytest.raises(quality.QualityGateError):
        checks.quality_gate(spark, sf001)


def test_gate_passes_when_only_warnings_fail(spark):
    report = spark.createDataFrame(
        [("not_null_trip_id", "fact", "fct_trips", "trip_id", "error", 0, "pass"),
         ("accepted_values_trip_type", "staging", "stg_green", "trip_type", "warn", 3, "warn")],
        quality.REPORT_COLUMNS,
    )
    assert quality.enforce(report) is report
