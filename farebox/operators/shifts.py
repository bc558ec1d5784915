"""What a driver can expect to earn in a shift, by where and when it starts.

Trips are first counted per zone, hour, dropoff zone and duration.  That table is
bounded by the number of zones, not of trips.  Each starting hour is then a task
of its own, which holds the hours of one shift and works backwards from its end:
what a zone is worth with some time left is the mean fare there, plus the mean
worth of where and when its trips end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A shift is counted in steps of this many minutes.
STEP_MINUTES = 15
STEPS_PER_HOUR = 60 // STEP_MINUTES
SHIFT_HOURS = 8

NEEDED = ("pickup_datetime", "pu_location_id", "do_location_id", "trip_duration_min", "total_amount")


def trip_choices(fact: DataFrame, hours: int = SHIFT_HOURS) -> DataFrame:
    """What may come next: a row per zone, hour, next zone and steps taken, with its ``share`` of trips.

    ``trips`` and ``fare`` are the number and mean total of all trips of the zone
    and hour.  Trips that outlast any shift count as taking all of it.
    """
    steps = F.ceil(F.col("trip_duration_min") / STEP_MINUTES)
    ways = (
        fact.dropna(subset=list(NEEDED))
        .groupBy(
            F.col("pu_location_id").alias("zone"),
            F.hour("pickup_datetime").alias("hour"),
            F.col("do_location_id").alias("next_zone"),
            F.least(steps, F.lit(hours * STEPS_PER_HOUR)).cast("int").alias("steps"),
        )
        .agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    )
    here = Window.partitionBy("zone", "hour")
    trips = F.sum("n").over(here)
    return ways.select(
        "zone", "hour", "next_zone", "steps", trips.alias("trips"), (F.sum("amount").over(here) / trips).alias("fare"), (F.col("n") / trips).alias("share")
    )


def _shift_from(hours: int):
    """Expected earnings per starting zone, for the choices of one starting hour."""

    def earnings(choices: pd.DataFrame) -> pd.DataFrame:
        total = hours * STEPS_PER_HOUR
        zones = np.union1d(choices.zone, choices.next_zone)
        # worth[step]: what each zone is worth from that step on; nothing once the shift is over.
        worth = np.zeros((2 * total + 1, len(zones)))
        by_hour = dict(list(choices.groupby("ahead")))
        for step in reversed(range(total)):
            worth[step] = worth[step + 1]
            now = by_hour.get(step // STEPS_PER_HOUR)
            if now is not None:
                zone, after = np.searchsorted(zones, now.zone), np.searchsorted(zones, now.next_zone)
                later = now.share.to_numpy() * worth[step + now.steps.to_numpy(), after]
                worth[step, np.unique(zone)] = 0
                worth[step] += np.bincount(zone, later, len(zones))
                spots = now.drop_duplicates("zone")
                worth[step, np.searchsorted(zones, spots.zone)] += spots.fare.to_numpy()
        first = by_hour.get(0, choices[:0]).drop_duplicates("zone")
        return pd.DataFrame(
            {
                "pu_location_id": first.zone,
                "start_hour": first.start,
                "trips": first.trips,
                "expected_revenue": worth[0, np.searchsorted(zones, first.zone)],
            }
        )

    return earnings


def shift_revenue(fact: DataFrame, hours: int = SHIFT_HOURS) -> DataFrame:
    """Expected earnings of a shift of back-to-back trips, per starting zone and hour with trips.

    A driver's next trip is any of the trips picked up in that zone and hour of day,
    with equal chances.  A trip earns its whole total, also if it outlasts the
    shift, and takes full steps.  Without trips, the driver waits a step.
    """
    ahead = F.explode(F.array(*[F.lit(h) for h in range(min(hours, 24))]))
    # A shift of more than a day comes back to the same hours.
    repeats = F.explode(F.sequence(F.col("ahead"), F.lit(hours - 1), F.lit(24)))
    return (
        trip_choices(fact, hours)
        .withColumn("ahead", ahead)
        .withColumn("start", F.pmod(F.col("hour") - F.col("ahead"), F.lit(24)))
        .withColumn("ahead", repeats)
        .groupBy("start")
        .applyInPandas(_shift_from(hours), "pu_location_id long, start_hour long, trips long, expected_revenue double")
    )
