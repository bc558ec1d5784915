"""Dashboard, audit and privacy jobs over staging, the fact and the marts.

Reports read the published marts; only measures that the marts don't keep come
from the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import adjustments, audits, distances, marts, occupancy, reports, shifts
from farebox.operators.staging import FLEET_SPECS
from farebox.plans.models import fact_table, mart_table, staged_union, zones_dimension
from farebox.session import job
from farebox.sources.tables import FLEETS, read_table, read_trips, read_zones


@job
def report_north_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per mile by pickup borough and time slot, both fleets together."""
    return reports.report_north_star(mart_table(spark, data_dir, "mart_zone_demand"))


@job
def report_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue by rate type and fleet with the airport premium."""
    fct = fact_table(spark, data_dir)
    return reports.report_revenue(mart_table(spark, data_dir, "mart_revenue"), fct)


@job
def report_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by weekday and by hour, both fleets together, each ranked."""
    return reports.report_demand(mart_table(spark, data_dir, "mart_demand_patterns"))


@job
def report_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip duration and trips by pickup zone and hour."""
    return reports.report_operations(mart_table(spark, data_dir, "mart_driver_performance"))


@job
def report_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash and card split, card tip rate and revenue per passenger by fleet."""
    fct = fact_table(spark, data_dir)
    return reports.report_customers(mart_table(spark, data_dir, "mart_customer_behavior"), fct)


@job
def top_demand_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest weekday-hour-fleet slots, with ties."""
    return reports.top_demand_slots(mart_table(spark, data_dir, "mart_demand_patterns"))


@job
def top_routes_by_revenue_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet, the 20 best-earning routes per mile among routes with 50+ trips."""
    return reports.top_routes_by_revenue_per_mile(fact_table(spark, data_dir))


@job
def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup month and fleet with month-over-month change."""
    return reports.monthly_revenue_trend(mart_table(spark, data_dir, "mart_revenue"))


@job
def borough_only_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship mart rolled up to pickup borough, for analysts without zone access."""
    return reports.borough_zone_demand(mart_table(spark, data_dir, "mart_zone_demand"))


@job
def hashed_location_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact export with zone ids replaced by their SHA-256 hex digests."""
    return reports.hashed_location_trips(fact_table(spark, data_dir))


@job
def fare_reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported against itemised totals by fleet, vendor, file month and status."""
    return audits.fare_reconciliation_summary(staged_union(spark, data_dir))


@job
def invalid_trip_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why staged trips are invalid or excluded, by fleet, file month and reason."""
    return audits.invalid_trip_breakdown(staged_union(spark, data_dir))


@job
def duplicate_submission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated trip submissions removed by dedup, by fleet and vendor."""
    return audits.duplicate_submission_report(staged_union(spark, data_dir))


@job
def raw_to_fact_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row funnel from raw to fact per fleet and file month."""
    return audits.raw_to_fact_funnel(staged_union(spark, data_dir), fact_table(spark, data_dir))


@job
def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vendor quality and revenue scorecard."""
    return audits.vendor_scorecard(staged_union(spark, data_dir), fact_table(spark, data_dir))


@job
def source_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, pickup range, out-of-month rows and exact repeats."""
    parts = [
        audits.source_file_profile(read_trips(spark, data_dir, f), f, FLEET_SPECS[f].pickup) for f in FLEETS
    ]
    return parts[0].unionByName(parts[1])


@job
def zone_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone names shared by several ids, which zone-level marts merge."""
    return audits.zone_name_collisions(read_zones(spark, data_dir))


@job
def mart_totals_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do every mart's trips and revenue add up to the fact's?"""
    fct = fact_table(spark, data_dir)
    return audits.mart_totals_consistency(spark, fct, {n: mart_table(spark, data_dir, n) for n in marts.MARTS})


@job
def dispute_adjustment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputes, voids, other unpaid trips and refunds, by fleet, file month and payment type."""
    return adjustments.dispute_adjustment_report(staged_union(spark, data_dir))


@job
def driver_shift_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue of an eight-hour shift per starting zone and hour."""
    return shifts.shift_revenue(fact_table(spark, data_dir))


@job
def route_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of trip minutes per well-travelled route and hour."""
    return reports.route_duration_profile(fact_table(spark, data_dir))


@job
def borough_masked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staged trips for analysts, with boroughs in place of exact zones."""
    return reports.borough_masked_trips(staged_union(spark, data_dir), zones_dimension(spark, data_dir))


@job
def cabs_on_trip_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabs under way per fleet and clock hour, on average and at the peak."""
    return occupancy.cabs_on_trip_by_hour(fact_table(spark, data_dir))


@job
def impossible_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips shorter than the straight line between their zones, and what they do to revenue per mile."""
    return distances.impossible_distance_report(fact_table(spark, data_dir), read_table(spark, data_dir, "zone_outlines"))


@job
def fleet_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet's share of trips and revenue per pickup borough and month."""
    return reports.fleet_share_by_borough(fact_table(spark, data_dir))


@job
def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean card tip rate by weekday, hour and fleet."""
    return reports.tip_rate_by_hour(fact_table(spark, data_dir))


@job
def airport_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport trips by pickup zone and hour, with their premium over other trips."""
    return reports.airport_trip_profile(fact_table(spark, data_dir))
