"""Report and audit jobs against their reference SQL."""

from __future__ import annotations

import pytest

from farebox.plans import reports, reports_sql
from tests.compare import assert_matches_sql

NAMES = [
    "report_north_star", "report_revenue", "report_demand", "report_operations", "report_customers",
    "top_demand_slots", "top_routes_by_revenue_per_mile", "monthly_revenue_trend", "borough_only_zone_demand",
    "hashed_location_trips", "fare_reconciliation_summary", "invalid_trip_breakdown",
    "duplicate_submission_report", "raw_to_fact_funnel", "vendor_scorecard", "source_file_profile",
    "zone_name_collisions", "mart_totals_consistency", "dispute_adjustment_report", "route_duration_profile",
    "borough_masked_trips", "cabs_on_trip_by_hour", "fleet_share_by_borough", "tip_rate_by_hour", "airport_trip_profile",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, odd_dir, name):
    sql = getattr(reports_sql, name.upper() + "_SQL")
    assert_matches_sql(getattr(reports, name)(spark, odd_dir), odd_dir, sql)


def test_mart_totals_add_up(spark, sf001):
    rows = reports.mart_totals_consistency(spark, sf001).collect()
    assert len(rows) == 5 and all(r.ok for r in rows)


def test_funnel_law_holds(spark, sf001):
    for r in reports.raw_to_fact_funnel(spark, sf001).collect():
        assert r.raw_rows >= r.invalid_rows + r.non_revenue_rows + r.duplicate_rows
