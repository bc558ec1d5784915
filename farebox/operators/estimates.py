"""Approximate and sampled aggregates.

* quantiles use ``percentile_approx`` (a mergeable sketch per group, built
  map-side);
* distinct counts use HyperLogLog++ (``approx_count_distinct``) over a 64-bit
  hash of NULL-safe key text;
* the sample is Bernoulli by a hash of the trip key, so every copy of a trip
  gets the same decision and the sample can be drawn before dedup: only the
  sampled rows are shuffled, and a retried task draws the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.keys import KEY_AMOUNTS, KEY_DECIMAL, NULL_SENTINEL, TRIP_KEY, surrogate_key
from farebox.operators.audits import file_month
from farebox.operators.facts import dedup_trips, enrich_fact, filter_revenue_trips

QUANTILES = (0.25, 0.5, 0.75, 0.9)
# Rank error of the quantile sketch is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(fct: DataFrame, value: str = "revenue_per_mile",
                     keys=("pu_borough", "time_slot", "taxi_type")) -> DataFrame:
    """Per group: exact count of non-NULL values and approximate p25/p50/p75/p90."""
    q = F.percentile_approx(F.col(value), list(QUANTILES), QUANTILE_ACCURACY)
    return (
        fct.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            *keys,
            "trips",
            *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)],
        )
    )


def _key_hash(cols) -> Column:
    """64-bit hash of NULL-safe text of ``cols`` (so (NULL, 5) and (5, NULL) differ).

    Amounts are written as exact decimals, as the trip key compares them.
    """
    def text(c: str) -> Column:
        v = F.col(c).cast(KEY_DECIMAL) if c in KEY_AMOUNTS else F.col(c)
        return F.coalesce(v.cast("string"), F.lit(NULL_SENTINEL))

    return F.xxhash64(F.concat_ws("\u0001", *[text(c) for c in cols]))


def approx_distinct_routes(staged: DataFrame) -> DataFrame:
    """Approximate distinct routes and trip keys per fleet and file month."""
    keyed = staged.select(
        "taxi_type",
        file_month().alias("file_month"),
        _key_hash(["pu_location_id", "do_location_id"]).alias("_route"),
        _key_hash(TRIP_KEY).alias("_trip"),
    )
    return keyed.groupBy("taxi_type", "file_month").agg(
        F.approx_count_distinct("_route", DISTINCT_RSD).alias("routes"),
        F.approx_count_distinct("_trip", DISTINCT_RSD).alias("trip_keys"),
    )


def key_sample(trips: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample by trip key: each key kept with probability ``fraction``."""
    bucket = F.pmod(F.xxhash64(surrogate_key(trips.schema), F.lit(seed)), F.lit(1_000_000))
    return trips.where(bucket < F.lit(int(round(fraction * 1_000_000))))


def sampled_zone_demand(staged: DataFrame, zones: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Zone-demand totals by borough, slot and fleet estimated from a sample of fact trips."""
    sampled = enrich_fact(dedup_trips(key_sample(filter_revenue_trips(staged), fraction, seed)), zones)
    scale = 1.0 / fraction
    return sampled.groupBy("pu_borough", "time_slot", "taxi_type").agg(
        F.round(F.count(F.lit(1)) * F.lit(scale)).cast("bigint").alias("est_trips"),
        (F.sum("total_amount") * F.lit(scale)).alias("est_revenue"),
    )
