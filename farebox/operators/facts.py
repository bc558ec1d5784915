"""The deduplicated trip fact.

Valid card and cash trips of both fleets, one row per trip key, enriched with
pickup and dropoff zones, hourly time attributes and unit revenue.

Plan shape: the revenue filter is pushed into the scans; dedup is the only
shuffle, of columns that don't follow from others (hash partitioned on the trip key, so the hot pickup zone cannot skew
it, and Spark's map-side window limit keeps one row per key and input
partition, so neither can a key with masses of repeated submissions); the
zone dimension is broadcast after a size check.  Time attributes are a pure function of the pickup hour and the
time dimension holds every staged hour, so they are computed inline instead of
joining the dimension: same values, no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.codes import REVENUE_PAYMENT_TYPES
from farebox.functions.keys import KEY_AMOUNTS, KEY_DECIMAL, TRIP_KEY, surrogate_key
from farebox.functions.ratios import revenue_per
from farebox.functions.timecols import hour_bucket, time_attributes
from farebox.operators.joins import bounded_broadcast, join_zone
from farebox.operators.staging import DERIVED_STAGED, STAGED_NAMES, with_derived, with_fees_summed
from farebox.sources.warehouse import dealt_by_month

FACT_COLUMNS = (
    ("trip_id", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("pu_location_id", "bigint"),
    ("do_location_id", "bigint"),
    ("vendor_id", "bigint"),
    ("taxi_type", "string"),
    ("payment_type", "bigint"),
    ("payment_type_desc", "string"),
    ("rate_code_id", "bigint"),
    ("rate_code_desc", "string"),
    ("_source_file", "string"),
    ("pu_borough", "string"),
    ("pu_zone", "string"),
    ("do_borough", "string"),
    ("do_zone", "string"),
    ("time_slot", "string"),
    ("hour_of_day", "bigint"),
    ("day_of_week_name", "string"),
    ("is_weekend", "boolean"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("trip_duration_min", "bigint"),
    ("is_airport_trip", "boolean"),
    ("fare_amount", "double"),
    ("tip_amount", "double"),
    ("total_amount", "double"),
    ("calculated_total", "double"),
    ("reporting_gap", "double"),
    ("reconciliation_status", "string"),
    ("revenue_per_mile", "double"),
    ("revenue_per_min", "double"),
    ("tip_rate", "double"),
    ("revenue_per_passenger", "double"),
)
FACT_NAMES = tuple(n for n, _ in FACT_COLUMNS)


def filter_revenue_trips(staged: DataFrame, payment_types=REVENUE_PAYMENT_TYPES) -> DataFrame:
    """Valid trips paid by one of ``payment_types``; NULL payment type is dropped."""
    return staged.where(~F.col("is_invalid_trip") & F.col("payment_type").isin(*payment_types))


def trip_key_partition() -> list[Column]:
    """Trip key for partitioning: amounts compared as exact decimals.

    They are turned back into doubles, which differ wherever the decimals do but take a
    third of the space in a shuffle.
    """
    return [
        F.col(n).cast(KEY_DECIMAL).cast("double") if n in KEY_AMOUNTS else F.col(n) for n in TRIP_KEY
    ]


def survivor_order() -> list[Column]:
    """Copies of one trip are ordered by source file, then every other staged
    column, ascending with NULLs last; the first one survives.

    Columns derived from earlier ones are left out: the order is the same.
    """
    rest = [n for n in STAGED_NAMES if n not in TRIP_KEY and n != "_source_file" and n not in DERIVED_STAGED]
    return [F.col("_source_file").asc_nulls_last()] + [F.col(n).asc_nulls_last() for n in rest]


def dedup_trips(candidates: DataFrame) -> DataFrame:
    """Keep one row per trip key (NULL equals NULL), the survivor by ``survivor_order``.

    Derived columns are left out; ``enrich_fact`` computes them for the survivors.
    """
    w = Window.partitionBy(*trip_key_partition()).orderBy(*survivor_order())
    return (
        candidates.drop(*DERIVED_STAGED)
        .withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def with_time_attributes(trips: DataFrame) -> DataFrame:
    """Hourly time attributes of the pickup, as the time dimension holds them.

    A NULL pickup matches no dimension row, so all its time columns are NULL.
    """
    attrs = time_attributes(hour_bucket("pickup_datetime"))
    known = F.col("pickup_datetime").isNotNull()
    return trips.select(
        "*",
        *[
            F.when(known, attrs[c]).alias(c)
            for c in ("time_slot", "hour_of_day", "day_of_week_name", "is_weekend")
        ],
    )


def trip_unit_metrics(trips: DataFrame) -> DataFrame:
    """Revenue per mile and minute, tip rate and revenue per passenger."""
    return trips.select(
        "*",
        revenue_per("total_amount", "trip_distance").alias("revenue_per_mile"),
        revenue_per("total_amount", "trip_duration_min").alias("revenue_per_min"),
        revenue_per("tip_amount", "fare_amount").alias("tip_rate"),
        revenue_per("total_amount", "passenger_count").alias("revenue_per_passenger"),
    )


def enrich_fact(deduped: DataFrame, zones: DataFrame, broadcast_zones: bool = True) -> DataFrame:
    """Derived columns, zones, time, unit metrics and ``trip_id`` for deduplicated trips."""
    z = bounded_broadcast(zones) if broadcast_zones else zones
    out = join_zone(with_derived(deduped), z, "pu_location_id", "pu")
    out = join_zone(out, z, "do_location_id", "do")
    out = with_time_attributes(out)
    out = trip_unit_metrics(out)
    out = out.withColumn("trip_id", surrogate_key(out.schema))
    return out.select(*FACT_NAMES)


def fact_trips(staged: DataFrame, zones: DataFrame, payment_types=REVENUE_PAYMENT_TYPES, by_month: bool = False) -> DataFrame:
    """Full build of the fact from staged trips of both fleets and ``dim_zones``.

    ``by_month`` deals the rows by pickup month, for a partitioned write.  That comes
    before they are enriched, while they are narrow, with their fees summed up.
    """
    trips = dedup_trips(filter_revenue_trips(staged, payment_types))
    return enrich_fact(dealt_by_month(with_fees_summed(trips)) if by_month else trips, zones)
