"""Staging: one select per fleet that renames, decodes, reconciles and flags.

Staging never drops a row.  Both fleets produce the same 32 columns in the
same order, so the union is a plain positional-safe ``unionByName``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.codes import (
    decode_payment_type,
    decode_rate_code,
    decode_trip_type,
)
from farebox.functions.fares import fare_components, reconciliation_status, reporting_gap
from farebox.functions.timecols import trip_duration_min
from farebox.sources.tables import GREEN, YELLOW


@dataclass(frozen=True)
class FleetSpec:
    """Where a fleet's raw columns differ from the common model."""

    taxi_type: str
    pickup: str
    dropoff: str
    airport_fee: str | None  # raw airport fee column, None if the fleet has none
    has_trip_type: bool


FLEET_SPECS = {
    YELLOW: FleetSpec(YELLOW, "tpep_pickup_datetime", "tpep_dropoff_datetime", "Airport_fee", False),
    GREEN: FleetSpec(GREEN, "lpep_pickup_datetime", "lpep_dropoff_datetime", None, True),
}

# The staged trip, 32 columns in order, with their Spark types.
STAGED_COLUMNS = (
    ("vendor_id", "bigint"),
    ("_source_file", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("trip_type", "bigint"),
    ("trip_type_desc", "string"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("rate_code_id", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("pu_location_id", "bigint"),
    ("do_location_id", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
    ("total_amount", "double"),
    ("trip_duration_min", "bigint"),
    ("calculated_total", "double"),
    ("reporting_gap", "double"),
    ("reconciliation_status", "string"),
    ("is_invalid_trip", "boolean"),
    ("payment_type_desc", "string"),
    ("rate_code_desc", "string"),
    ("is_airport_trip", "boolean"),
    ("taxi_type", "string"),
)
STAGED_NAMES = tuple(n for n, _ in STAGED_COLUMNS)

# Raw column -> staged name for the columns that are only renamed and typed.
_RENAMES = (
    ("VendorID", "vendor_id", "bigint"),
    ("passenger_count", "passenger_count", "bigint"),
    ("trip_distance", "trip_distance", "double"),
    ("RatecodeID", "rate_code_id", "bigint"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    ("PULocationID", "pu_location_id", "bigint"),
    ("DOLocationID", "do_location_id", "bigint"),
    ("payment_type", "payment_type", "bigint"),
    ("fare_amount", "fare_amount", "double"),
    ("extra", "extra", "double"),
    ("mta_tax", "mta_tax", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("improvement_surcharge", "improvement_surcharge", "double"),
    ("congestion_surcharge", "congestion_surcharge", "double"),
    ("total_amount", "total_amount", "double"),
)


def _raw(df: DataFrame, name: str, dtype: str) -> Column:
    """Raw column by case-insensitive name, cast; NULL when the raw table lacks it."""
    lower = {c.lower(): c for c in df.columns}
    if name.lower() in lower:
        return F.col(f"`{lower[name.lower()]}`").cast(dtype)
    return F.lit(None).cast(dtype)


def flag_invalid_trip() -> Column:
    """TRUE when fare, distance, total, whole minutes or passengers is <= 0.

    NULL tests count as false, so the flag is never NULL.
    """
    tests = [
        F.col("fare_amount") <= 0,
        F.col("trip_distance") <= 0,
        F.col("total_amount") <= 0,
        F.col("trip_duration_min") <= 0,
        F.col("passenger_count") <= 0,
    ]
    any_true = tests[0]
    for t in tests[1:]:
        any_true = any_true | t
    return F.coalesce(any_true, F.lit(False))


# Staged columns of the fact's trips that follow from the other staged columns.
DERIVED_STAGED = (
    "trip_type_desc",
    "trip_duration_min",
    "calculated_total",
    "reporting_gap",
    "reconciliation_status",
    "is_invalid_trip",
    "payment_type_desc",
    "rate_code_desc",
    "is_airport_trip",
)


ITEMISED = "itemised"


def with_fees_summed(trips: DataFrame) -> DataFrame:
    """Staged trips with one itemised sum in place of the fees that the fact doesn't keep.

    Green trips have no airport fee, so reading it as 0 leaves their total as it is.
    """
    summed = trips.withColumn(ITEMISED, fare_components("airport_fee"))
    return summed.drop(
        "extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "cbd_congestion_fee"
    )


def with_derived(trips: DataFrame) -> DataFrame:
    """Staged trips of both fleets with their derived columns computed anew.

    Trips are shuffled without these columns, which are more than half of a row.
    """
    itemised = F.col("calculated_total")
    if ITEMISED not in trips.columns:
        trips = trips.withColumn(ITEMISED, fare_components("airport_fee"))
    return (
        trips.drop(*DERIVED_STAGED)
        .withColumns(
            {
                "trip_duration_min": trip_duration_min("pickup_datetime", "dropoff_datetime"),
                "calculated_total": F.col(ITEMISED),
            }
        )
        .drop(ITEMISED)
        .withColumns(
            {
                "trip_type_desc": F.when(F.col("taxi_type") == GREEN, decode_trip_type("trip_type")),
                "reporting_gap": reporting_gap(itemised=itemised),
                "reconciliation_status": reconciliation_status(itemised=itemised),
                "is_invalid_trip": flag_invalid_trip(),
                "payment_type_desc": decode_payment_type("payment_type"),
                "rate_code_desc": decode_rate_code("rate_code_id"),
                "is_airport_trip": F.when(F.col("taxi_type") == GREEN, F.lit(False)).otherwise(F.col("airport_fee") > 0),
            }
        )
    )


def stage_trips(raw: DataFrame, fleet: str, gap_mode: str = "documented") -> DataFrame:
    """Stage one fleet's raw rows into the 32-column trip model.

    ``cbd_congestion_fee`` NULL becomes 0; other amounts keep their NULLs.  The
    airport fee is yellow-only: green rows carry NULL and leave it out of the
    itemised total.  ``gap_mode`` selects the reporting-gap formula (see
    ``farebox.functions.fares.reporting_gap``).
    """
    spec = FLEET_SPECS[fleet]
    base = [_raw(raw, src, t).alias(dst) for src, dst, t in _RENAMES]
    base += [
        _raw(raw, "_source_file", "string").alias("_source_file"),
        _raw(raw, spec.pickup, "timestamp_ntz").alias("pickup_datetime"),
        _raw(raw, spec.dropoff, "timestamp_ntz").alias("dropoff_datetime"),
        (
            _raw(raw, "trip_type", "bigint")
            if spec.has_trip_type
            else F.lit(None).cast("bigint")
        ).alias("trip_type"),
        (
            _raw(raw, spec.airport_fee, "double")
            if spec.airport_fee
            else F.lit(None).cast("double")
        ).alias("airport_fee"),
        F.coalesce(_raw(raw, "cbd_congestion_fee", "double"), F.lit(0.0)).alias(
            "cbd_congestion_fee"
        ),
    ]
    typed = raw.select(*base)

    itemised = fare_components("airport_fee" if spec.airport_fee else None)
    derived = typed.select(
        "*",
        trip_duration_min("pickup_datetime", "dropoff_datetime").alias("trip_duration_min"),
        itemised.alias("calculated_total"),
    ).select(
        "*",
        reporting_gap(itemised=F.col("calculated_total"), mode=gap_mode).alias("reporting_gap")
        if gap_mode == "documented"
        else reporting_gap(mode=gap_mode).alias("reporting_gap"),
        reconciliation_status(itemised=F.col("calculated_total")).alias("reconciliation_status"),
        flag_invalid_trip().alias("is_invalid_trip"),
        decode_payment_type("payment_type").alias("payment_type_desc"),
        decode_rate_code("rate_code_id").alias("rate_code_desc"),
        (
            (F.col("airport_fee") > 0)
            if spec.airport_fee
            else F.lit(False)
        ).alias("is_airport_trip"),
        (
            decode_trip_type("trip_type")
            if spec.has_trip_type
            else F.lit(None).cast("string")
        ).alias("trip_type_desc"),
        F.lit(spec.taxi_type).alias("taxi_type"),
    )
    return derived.select(*STAGED_NAMES)


def stage_yellow(raw: DataFrame, gap_mode: str = "documented") -> DataFrame:
    return stage_trips(raw, YELLOW, gap_mode)


def stage_green(raw: DataFrame, gap_mode: str = "documented") -> DataFrame:
    return stage_trips(raw, GREEN, gap_mode)


def union_fleets(*staged: DataFrame) -> DataFrame:
    """Bag union of staged fleets; repeats stay."""
    out = staged[0]
    for df in staged[1:]:
        out = out.unionByName(df)
    return out
