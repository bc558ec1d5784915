"""Audits of staging, dedup and the fact: where rows go and why.

Each audit is one or two partial aggregations.  The duplicate audits group by
the full staged row and then by the trip key; both groupings combine rows
map-side before their shuffle, so a trip submitted a huge number of times
reaches the reducers as a handful of partial counts, not as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.codes import REVENUE_PAYMENT_TYPES
from farebox.functions.fares import RECONCILED, reporting_gap
from farebox.functions.keys import TRIP_KEY
from farebox.operators.facts import filter_revenue_trips, trip_key_partition
from farebox.operators.quality import EXEMPT_VENDORS
from farebox.operators.staging import DERIVED_STAGED, STAGED_NAMES

FILE_MONTH_PATTERN = r"(\d{4}-\d{2})"


def file_month(col: str = "_source_file") -> Column:
    """``YYYY-MM`` named in a monthly file name; NULL when the name has none."""
    m = F.regexp_extract(F.col(col), FILE_MONTH_PATTERN, 1)
    return F.when(m != "", m)


def fare_reconciliation_summary(staged: DataFrame) -> DataFrame:
    """Reported against itemised totals by fleet, vendor, file month and status."""
    return (
        staged.withColumn("file_month", file_month())
        .withColumn("_gap_as_coded", reporting_gap(mode="as_coded"))
        .groupBy("taxi_type", "vendor_id", "file_month", "reconciliation_status")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("total_reported"),
            F.sum("calculated_total").alias("total_itemised"),
            F.sum("reporting_gap").alias("gap_sum"),
            F.sum("_gap_as_coded").alias("gap_as_coded_sum"),
        )
    )


def invalid_reasons() -> list[tuple[str, Column]]:
    """Exclusion reasons; they overlap."""
    return [
        ("fare_not_positive", F.col("fare_amount") <= 0),
        ("distance_not_positive", F.col("trip_distance") <= 0),
        ("total_not_positive", F.col("total_amount") <= 0),
        ("duration_not_positive", F.col("trip_duration_min") <= 0),
        ("passengers_not_positive", F.col("passenger_count") <= 0),
        ("non_revenue_payment", ~F.coalesce(F.col("payment_type").isin(*REVENUE_PAYMENT_TYPES), F.lit(False))),
        ("any_invalid", F.col("is_invalid_trip")),
    ]


def invalid_trip_breakdown(staged: DataFrame) -> DataFrame:
    """Rows per (fleet, file month, reason) for each overlapping exclusion reason."""
    reasons = F.array(
        *[F.struct(F.lit(n).alias("reason"), F.coalesce(c, F.lit(False)).alias("hit")) for n, c in invalid_reasons()]
    )
    return (
        staged.select("taxi_type", file_month().alias("file_month"), F.explode(reasons).alias("r"))
        .where("r.hit")
        .groupBy("taxi_type", "file_month", F.col("r.reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def _key_copies(candidates: DataFrame) -> DataFrame:
    """Per trip key: copies and distinct full rows among them.

    Full rows compare every staged column, NULL equal to NULL.  Columns that follow
    from others are equal where those are, so they are left out.
    """
    full = candidates.groupBy(*[n for n in STAGED_NAMES if n not in DERIVED_STAGED]).agg(F.count(F.lit(1)).alias("_n"))
    return full.groupBy(*[c.alias(name) for c, name in zip(trip_key_partition(), TRIP_KEY)]).agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("full_rows"),
    )


def duplicate_submission_report(staged: DataFrame) -> DataFrame:
    """Repeated submissions among fact candidates, by fleet and vendor."""
    per_key = _key_copies(filter_revenue_trips(staged))
    return per_key.groupBy("taxi_type", "vendor_id").agg(
        F.sum("copies").cast("bigint").alias("candidate_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("removed"),
        F.sum(F.col("copies") - F.col("full_rows")).cast("bigint").alias("exact_copies"),
        F.count_if(F.col("full_rows") > 1).alias("keys_with_differing_copies"),
    )


def raw_to_fact_funnel(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows from raw to fact per fleet and file month.

    ``raw = invalid + non_revenue + duplicate + fact`` whenever dedup survivors
    stay in their own file month.
    """
    revenue = F.coalesce(F.col("payment_type").isin(*REVENUE_PAYMENT_TYPES), F.lit(False))
    tagged = staged.withColumn("file_month", file_month())
    counts = tagged.groupBy("taxi_type", "file_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("is_invalid_trip")).alias("invalid_rows"),
        F.count_if(~F.col("is_invalid_trip") & ~revenue).alias("non_revenue_rows"),
    )
    cands = filter_revenue_trips(tagged)
    distinct_keys = (
        cands.select("taxi_type", "file_month", *trip_key_partition())
        .distinct()
        .groupBy("taxi_type", "file_month")
        .agg(F.count(F.lit(1)).alias("_keys"))
    )
    cand_rows = cands.groupBy("taxi_type", "file_month").agg(F.count(F.lit(1)).alias("_cands"))
    kept = (
        fact.withColumn("file_month", file_month())
        .groupBy("taxi_type", "file_month")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    keys = ["taxi_type", "file_month"]

    def j(a, b):
        return a.join(b, [a[k].eqNullSafe(b[k]) for k in keys], "left").select(
            a["*"], *[b[c] for c in b.columns if c not in keys]
        )

    out = j(j(j(counts, cand_rows), distinct_keys), kept)
    return out.select(
        "taxi_type",
        "file_month",
        "raw_rows",
        "invalid_rows",
        "non_revenue_rows",
        (F.coalesce("_cands", F.lit(0)) - F.coalesce("_keys", F.lit(0))).cast("bigint").alias("duplicate_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def vendor_scorecard(staged: DataFrame, fact: DataFrame, exempt=EXEMPT_VENDORS) -> DataFrame:
    """Per fleet and vendor: quality shares, duplicates removed and fact revenue.

    ``fact`` is the full build over ``staged``.  It holds one row per trip key, and the
    key includes fleet and vendor, so candidates without a row there are the duplicates
    that dedup removed; trips need not be shuffled again to count them.
    """
    keys = ["taxi_type", "vendor_id"]
    candidate = ~F.col("is_invalid_trip") & F.col("payment_type").isin(*REVENUE_PAYMENT_TYPES)
    base = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("is_invalid_trip")).alias("_invalid"),
        F.count_if(F.col("reconciliation_status") != RECONCILED).alias("_unreconciled"),
        F.count_if(candidate).alias("_candidates"),
    )
    facts = fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_fact_trips"), F.sum("total_amount").alias("_fact_revenue")
    )

    def j(a, b):
        return a.join(b, [a[k].eqNullSafe(b[k]) for k in keys], "left").select(
            a["*"], *[b[c] for c in b.columns if c not in keys]
        )

    out = j(base, facts)
    return out.select(
        "taxi_type",
        "vendor_id",
        "staged_rows",
        (F.col("_invalid") / F.col("staged_rows")).alias("invalid_share"),
        (F.col("_unreconciled") / F.col("staged_rows")).alias("unreconciled_share"),
        (F.col("_candidates") - F.coalesce("_fact_trips", F.lit(0))).cast("bigint").alias("duplicate_rows"),
        F.coalesce("_fact_trips", F.lit(0)).cast("bigint").alias("fact_trips"),
        F.coalesce("_fact_revenue", F.lit(0.0)).alias("fact_revenue"),
        F.coalesce(F.col("vendor_id").isin(*exempt), F.lit(False)).alias("exempt"),
    )


def source_file_profile(raw: DataFrame, taxi_type: str, pickup_col: str) -> DataFrame:
    """Per landed file: rows, pickup range, rows outside the file's month, NULL
    pickups and exact repeats (NULL equal to NULL)."""
    month = file_month()
    start = F.to_timestamp_ntz(F.concat(month, F.lit("-01 00:00:00")))
    nxt = F.to_timestamp_ntz(F.concat(F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 1), "yyyy-MM"), F.lit("-01 00:00:00")))
    p = F.col(pickup_col)
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeats = distinct_rows.groupBy("_source_file").agg(
        F.sum(F.col("_n") - 1).cast("bigint").alias("exact_repeats")
    )
    prof = (
        raw.select("_source_file", p.alias("_p"))
        .withColumn("_start", start)
        .withColumn("_next", nxt)
        .groupBy("_source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("_p").alias("min_pickup"),
            F.max("_p").alias("max_pickup"),
            F.count_if(F.col("_p") < F.col("_start")).alias("rows_before_month"),
            F.count_if(F.col("_p") >= F.col("_next")).alias("rows_after_month"),
            F.count_if(F.col("_p").isNull()).alias("null_pickups"),
        )
    )
    return prof.join(repeats, "_source_file", "left").select(
        F.lit(taxi_type).alias("taxi_type"),
        "_source_file",
        file_month().alias("file_month"),
        "rows",
        "min_pickup",
        "max_pickup",
        "rows_before_month",
        "rows_after_month",
        "null_pickups",
        F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
    )


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Zone names carried by several ids (exact), and names colliding only after
    trimming and lower-casing (``exact`` FALSE)."""
    exact = (
        zones.groupBy(F.col("Zone").alias("zone"))
        .agg(
            F.array_sort(F.collect_set(F.col("LocationID").cast("bigint"))).alias("location_ids"),
            F.array_sort(F.collect_set("Borough")).alias("boroughs"),
        )
        .where(F.size("location_ids") >= 2)
        .withColumn("exact", F.lit(True))
    )
    folded = (
        zones.groupBy(F.lower(F.trim(F.col("Zone"))).alias("zone"))
        .agg(
            F.array_sort(F.collect_set(F.col("LocationID").cast("bigint"))).alias("location_ids"),
            F.array_sort(F.collect_set("Borough")).alias("boroughs"),
            F.count_distinct("Zone").alias("_texts"),
        )
        .where(F.col("_texts") > 1)
        .drop("_texts")
        .withColumn("exact", F.lit(False))
    )
    return exact.unionByName(folded)


def mart_totals_consistency(spark, fact: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: do its trips and revenue add up to the fact's (and shares to 1)?"""
    ft = fact.agg(F.count(F.lit(1)).alias("fact_trips"), F.sum("total_amount").alias("fact_revenue"))
    parts = []
    for name, mart in marts.items():
        share = (
            F.sum("payment_type_share") if "payment_type_share" in mart.columns else F.lit(None).cast("double")
        )
        parts.append(
            mart.agg(
                F.lit(name).alias("mart"),
                F.sum("total_trips").cast("bigint").alias("mart_trips"),
                F.sum("gross_revenue").alias("mart_revenue_sum"),
                share.alias("_share"),
            )
        )
    sums = parts[0]
    for p in parts[1:]:
        sums = sums.unionByName(p)
    rev_ok = F.abs(F.col("mart_revenue_sum") - F.col("fact_revenue")) <= F.lit(1e-6) * F.greatest(
        F.abs(F.col("fact_revenue")), F.lit(1.0)
    )
    share_ok = F.col("_share").isNull() | (F.abs(F.col("_share") - 1.0) <= 1e-9)
    one = F.lit(1).alias("_one")
    return sums.select("*", one).join(F.broadcast(ft.select("*", one)), "_one").select(
        "mart",
        "mart_trips",
        "fact_trips",
        "mart_revenue_sum",
        "fact_revenue",
        F.coalesce((F.col("mart_trips") == F.col("fact_trips")) & rev_ok & share_ok, F.lit(False)).alias("ok"),
    )
