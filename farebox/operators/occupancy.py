"""How many cabs carry passengers at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = "interval 1 hour"


def cabs_on_trip_by_hour(fact: DataFrame) -> DataFrame:
    """Per fleet and clock hour: pickups, and cabs under way on average and at the peak.

    A trip is cut at full hours.  What begins and ends at one instant is added up
    first, so an hour has as many rows as instants, not as trips; the running sum
    over them is the number of cabs under way.
    """
    trips = fact.select("taxi_type", F.col("pickup_datetime").alias("start"), F.col("dropoff_datetime").alias("end")).where("start < end")
    hours = F.expr(f"sequence(cast(date_trunc('hour', start) as timestamp_ntz), end - interval 1 microsecond, {HOUR})")
    parts = trips.select("*", F.explode(hours).alias("hour_start")).select(
        "taxi_type",
        "hour_start",
        (F.col("start") >= F.col("hour_start")).cast("int").alias("pickups"),
        F.greatest("start", "hour_start").alias("start"),
        F.least("end", F.expr(f"hour_start + {HOUR}")).alias("end"),
    )
    begins = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), "pickups")
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("pickups"))
    instants = (
        parts.select("taxi_type", "hour_start", F.inline(F.array(begins, ends)))
        .groupBy("taxi_type", "hour_start", "at")
        .agg(F.sum("change").alias("change"), F.sum("pickups").alias("pickups"))
    )
    # Time under way is when trips end less when they begin, counted from the start of the hour.
    so_far = Window.partitionBy("taxi_type", "hour_start").orderBy("at")
    since = F.timestamp_diff("MICROSECOND", F.col("hour_start"), F.col("at"))
    return (
        instants.withColumn("cabs", F.sum("change").over(so_far))
        .groupBy("taxi_type", "hour_start")
        .agg(
            F.sum("pickups").alias("pickups"),
            (-F.sum(since * F.col("change")) / 3.6e9).alias("mean_cabs"),
            F.max("cabs").alias("peak_cabs"),
        )
    )
