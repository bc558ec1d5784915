"""Reconciliation anomalies and data-derived vendor exemptions.

The fixed rule flags any total more than 0.01 away from its itemised sum and
then exempts a hard-coded vendor list.  Here the data decide:

* ``reconciliation_anomaly_scores`` -- a robust z-score of each trip's
  reporting gap against its vendor, fleet and rate type's usual gap (median
  and median absolute deviation from a sketch per group), so systematic
  conventions (a vendor that always leaves out a surcharge) score low and
  one-off faults score high;
* ``vendor_fault_rules`` -- per vendor, how often totals fail to reconcile
  and whether the failures follow one dominant gap (a reporting convention
  worth exempting) or scatter (faults to keep flagging).

Group statistics come from one partial aggregation each and are joined back
by broadcast; their size is bounded by the number of vendor/fleet/rate
groups, not by trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.fares import RECONCILED
from farebox.operators.joins import bounded_broadcast
from farebox.operators.quality import EXEMPT_VENDORS

SCORE_KEYS = ("taxi_type", "vendor_id", "rate_code_id")
MAD_SCALE = 1.4826  # makes the MAD estimate a standard deviation under normality
ANOMALY_THRESHOLD = 3.5
SKETCH_ACCURACY = 10_000


def _join_on_keys(left: DataFrame, stats: DataFrame, keys) -> DataFrame:
    """Left-join group statistics (keys renamed apart) with NULL-equal keys."""
    renamed = stats.select(*[F.col(k).alias(f"_g_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_g_{k}"]) for k in keys]
    return left.join(bounded_broadcast(renamed), cond, "left").drop(*[f"_g_{k}" for k in keys])


def reconciliation_anomaly_scores(staged: DataFrame) -> DataFrame:
    """Per staged trip: its gap, its group's median gap and MAD, and a robust score."""
    base = staged.where(F.col("reporting_gap").isNotNull())
    med = base.groupBy(*SCORE_KEYS).agg(
        F.percentile_approx("reporting_gap", 0.5, SKETCH_ACCURACY).alias("group_median_gap")
    )
    dev = (
        _join_on_keys(base.select(*SCORE_KEYS, "reporting_gap"), med, SCORE_KEYS)
        .withColumn("_d", F.abs(F.col("reporting_gap") - F.col("group_median_gap")))
        .groupBy(*SCORE_KEYS)
        .agg(F.first("group_median_gap").alias("group_median_gap"),
             F.percentile_approx("_d", 0.5, SKETCH_ACCURACY).alias("group_mad"))
    )
    scored = _join_on_keys(staged, dev, SCORE_KEYS)
    spread = F.greatest(F.col("group_mad") * F.lit(MAD_SCALE), F.lit(0.01))
    score = F.abs(F.col("reporting_gap") - F.col("group_median_gap")) / spread
    return scored.select(
        *SCORE_KEYS,
        "_source_file",
        "pickup_datetime",
        "pu_location_id",
        "total_amount",
        "calculated_total",
        "reporting_gap",
        "reconciliation_status",
        "group_median_gap",
        "group_mad",
        score.alias("anomaly_score"),
        F.coalesce(score > F.lit(ANOMALY_THRESHOLD), F.lit(False)).alias("is_anomaly"),
    )


def vendor_fault_rules(staged: DataFrame, min_unreconciled_share: float = 0.01,
                       min_dominant_share: float = 0.6) -> DataFrame:
    """Per vendor: unreconciled share, the most common gap among its unreconciled
    trips and its share, and a derived exemption.

    A vendor is exempt when its totals fail often (at least
    ``min_unreconciled_share``) and one gap value explains most failures
    (at least ``min_dominant_share``): a consistent convention rather than
    faults.  The hard-coded list is shown alongside.
    """
    unrec = F.col("reconciliation_status") != RECONCILED
    totals = staged.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count_if(unrec).alias("unreconciled_rows")
    )
    gaps = (
        staged.where(unrec & F.col("reporting_gap").isNotNull())
        .groupBy("vendor_id", F.round("reporting_gap", 2).alias("gap"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("vendor_id")
        .agg(F.max_by("gap", F.struct("n", F.negative("gap"))).alias("dominant_gap"),
             F.max("n").alias("_top"), F.sum("n").alias("_gapped"))
    )
    gaps = gaps.withColumnRenamed("vendor_id", "_g_vendor_id")
    out = totals.join(gaps, totals["vendor_id"].eqNullSafe(gaps["_g_vendor_id"]), "left").select(
        "vendor_id",
        "staged_rows",
        "unreconciled_rows",
        (F.col("unreconciled_rows") / F.col("staged_rows")).alias("unreconciled_share"),
        "dominant_gap",
        F.coalesce(F.col("_top") / F.col("_gapped"), F.lit(0.0)).alias("dominant_gap_share"),
    )
    derived = (F.col("unreconciled_share") >= min_unreconciled_share) & (
        F.col("dominant_gap_share") >= min_dominant_share
    )
    return out.select(
        "*",
        F.coalesce(derived, F.lit(False)).alias("exempt"),
        F.coalesce(F.col("vendor_id").isin(*EXEMPT_VENDORS), F.lit(False)).alias("listed_exempt"),
    )
