"""Approximate, sampled and graph jobs over staging and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import estimates, zone_graph
from farebox.plans.models import fact_table, staged_union, zones_dimension
from farebox.session import job


@job
def approx_revenue_per_mile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and p90 of revenue per mile by borough, slot and fleet."""
    return estimates.approx_quantiles(fact_table(spark, data_dir))


@job
def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct routes and trip keys per fleet and file month."""
    return estimates.approx_distinct_routes(staged_union(spark, data_dir))


@job
def sampled_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-demand totals estimated from a 1% sample of fact trips."""
    return estimates.sampled_zone_demand(staged_union(spark, data_dir), zones_dimension(spark, data_dir))


@job
def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked as destinations by stationary trip flow."""
    return zone_graph.zone_flow_rank(spark, fact_table(spark, data_dir))
