"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import re

from farebox.operators import audits, marts
from farebox.operators.staging import with_derived
from farebox.plans import checks, models
from farebox.session import prepare_session


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def plan_tree(df) -> str:
    """The operator tree of the formatted plan (without the per-node details)."""
    return plan_text(df).split("\n\n")[0]


def test_fact_plan_pushes_filters_broadcasts_zones_and_limits_before_shuffle(spark, sf001):
    prepare_session(spark)
    fact = models.fact_plan(spark, sf001)
    text, tree = plan_text(fact), plan_tree(fact)
    assert "PushedFilters: [In(payment_type, [1,2])]" in text
    assert tree.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in tree
    # one row per trip key and input partition before the dedup shuffle
    assert tree.count("WindowGroupLimit") == 2 and "row_number(), 1, Partial" in text
    assert tree.count("Exchange") - tree.count("BroadcastExchange") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in text


def test_fact_is_shuffled_without_columns_that_follow_from_others(spark, sf001):
    text = plan_text(models.fact_plan(spark, sf001, by_month=True))
    shuffled = [part for part in text.split("\n\n") if re.match(r"\n?\(\d+\) Exchange", part)]
    assert len(shuffled) == 2
    for part in shuffled:
        assert "total_amount" in part
        for name in ("payment_type_desc", "reconciliation_status", "calculated_total", "trip_id", "pu_zone", "time_slot"):
            assert name not in part


def test_fees_are_summed_before_trips_are_dealt_by_month(spark, sf001):
    text = plan_text(models.fact_plan(spark, sf001, by_month=True))
    dealt = [part for part in text.split("\n\n") if "REBALANCE_PARTITIONS_BY_COL" in part]
    assert len(dealt) == 1 and "total_amount" in dealt[0]
    assert not any(fee in dealt[0] for fee in ("extra", "mta_tax", "tolls_amount", "cbd_congestion_fee"))


def test_vendor_scorecard_shuffles_only_counts(spark, sf001):
    fact = models.fact_table(spark, sf001)
    text = plan_text(audits.vendor_scorecard(models.staged_union(spark, sf001), fact))
    shuffled = [part for part in text.split("\n\n") if re.match(r"\n?\(\d+\) Exchange", part)]
    assert shuffled and not any("pickup_datetime" in part for part in shuffled)


def test_duplicates_are_counted_without_columns_that_follow_from_others(spark, sf001):
    text = plan_text(audits.duplicate_submission_report(models.staged_union(spark, sf001)))
    shuffled = [part for part in text.split("\n\n") if re.match(r"\n?\(\d+\) Exchange", part)]
    assert shuffled and not any("payment_type_desc" in part or "calculated_total" in part for part in shuffled)


def test_derived_columns_are_those_of_staging(spark, odd_dir):
    staged = models.staged_union(spark, odd_dir)
    again = with_derived(staged).select(*staged.columns)
    assert staged.exceptAll(again).count() == 0 and again.exceptAll(staged).count() == 0


def test_mart_aggregates_partially_before_shuffle(spark, sf001):
    text = plan_text(marts.mart_zone_demand(models.fact_plan(spark, sf001)))
    assert "partial_count" in text and "partial_sum" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(checks.staging_not_null_violations(spark, sf001))
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("store_and_fwd_flag" not in line for line in read_schemas)
