"""Zone and hourly time dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farebox.functions.timecols import hour_bucket, time_attributes

ZONE_LOOKUP_SCHEMA = StructType(
    [
        StructField("LocationID", LongType()),
        StructField("Borough", StringType()),
        StructField("Zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)

DIM_TIME_COLUMNS = (
    "hour_timestamp",
    "hour_of_day",
    "day_of_week_num",
    "day_of_week_name",
    "month",
    "year",
    "is_weekend",
    "time_slot",
)


def load_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed, quoted zone lookup CSV with a fixed schema.

    The literal text ``N/A`` is a value, not NULL; values are neither trimmed
    nor re-cased.
    """
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(ZONE_LOOKUP_SCHEMA)
        .csv(path)
    )


def dim_zones(lookup: DataFrame) -> DataFrame:
    """``location_id, borough, zone, service_zone`` from the zone lookup."""
    return lookup.select(
        F.col("LocationID").cast("bigint").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def dim_time(staged: DataFrame) -> DataFrame:
    """One row per distinct pickup hour over all staged trips, invalid ones too.

    The distinct runs on the single hour column, so partial aggregation shrinks
    each task's rows to its distinct hours before the shuffle.
    """
    hours = staged.select(hour_bucket("pickup_datetime").alias("hour_timestamp")).distinct()
    attrs = time_attributes("hour_timestamp")
    return hours.select("hour_timestamp", *[attrs[c].alias(c) for c in DIM_TIME_COLUMNS[1:]])
