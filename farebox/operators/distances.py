"""Trips reported shorter than the straight line between their zones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import bounded_broadcast

#: Miles by which a distance may fall short before it counts as impossible.
TOLERANCE = 1e-6


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def _nearest(points: np.ndarray, corners: np.ndarray) -> float:
    """The shortest way from any of the points to any side of a polygon."""
    side = np.roll(corners, -1, axis=0) - corners
    away = points[:, None] - corners[None]
    length = np.maximum((side**2).sum(1), 1e-300)
    along = np.clip((away * side).sum(2) / length, 0, 1)
    return float(np.sqrt(((away - along[..., None] * side) ** 2).sum(2)).min())


def _inside(point: np.ndarray, corners: np.ndarray) -> bool:
    """Whether a ray from the point crosses the polygon's border an odd number of times."""
    after = np.roll(corners, -1, axis=0)
    spans = (corners[:, 1] > point[1]) != (after[:, 1] > point[1])
    a, b = corners[spans], after[spans]
    at = a[:, 0] + (point[1] - a[:, 1]) / (b[:, 1] - a[:, 1]) * (b[:, 0] - a[:, 0])
    return int((at > point[0]).sum()) % 2 == 1


def polygon_gap(a: np.ndarray, b: np.ndarray) -> float:
    """The shortest straight line between two areas, given by their corners; 0 if they touch or overlap."""
    side_a, side_b = (np.roll(x, -1, axis=0) - x for x in (a, b))
    apart = b[None] - a[:, None]
    # Two sides cross if each has the other's ends on both of its hands.
    ends_b = _cross(side_a[:, None], apart) * _cross(side_a[:, None], apart + side_b[None])
    ends_a = _cross(side_b[None], -apart) * _cross(side_b[None], side_a[:, None] - apart)
    if ((ends_a < 0) & (ends_b < 0)).any() or _inside(a[0], b) or _inside(b[0], a):
        return 0.0
    return min(_nearest(a, b), _nearest(b, a))


def _gaps(batches):
    for pairs in batches:
        corners = lambda row, side: np.column_stack([row[f"{side}_x"], row[f"{side}_y"]]).astype(float)
        gaps = [polygon_gap(corners(row, "pu"), corners(row, "do")) for row in pairs.to_dict("records")]
        yield pd.DataFrame({"pu": pairs.pu, "do": pairs.do, "gap": gaps})


def zone_gaps(fact: DataFrame, outlines: DataFrame) -> DataFrame:
    """``pu, do, gap`` for every pair of outlined zones that trips connect, in miles.

    Zones with a missing coordinate count as not outlined.
    """
    known = outlines.where(F.size("corner_x") > 0).where("forall(corner_x, x -> x is not null) and forall(corner_y, y -> y is not null)")
    side = lambda name: bounded_broadcast(
        known.select(F.col("LocationID").alias(name), F.col("corner_x").alias(f"{name}_x"), F.col("corner_y").alias(f"{name}_y"))
    )
    pairs = fact.select(F.col("pu_location_id").alias("pu"), F.col("do_location_id").alias("do")).distinct()
    return pairs.join(side("pu"), "pu").join(side("do"), "do").mapInPandas(_gaps, "pu long, do long, gap double")


def impossible_distance_report(fact: DataFrame, outlines: DataFrame) -> DataFrame:
    """Per pickup borough and time slot: impossible distances, and revenue per mile with and without them.

    The gaps are broadcast: there are at most as many as pairs of outlined zones.
    """
    gaps = F.broadcast(zone_gaps(fact, outlines))
    joined = fact.join(gaps, (F.col("pu_location_id") == F.col("pu")) & (F.col("do_location_id") == F.col("do")), "left")
    impossible = F.coalesce(F.col("trip_distance") < F.col("gap") - TOLERANCE, F.lit(False))
    return joined.groupBy("pu_borough", "time_slot").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("gap").isNotNull() & F.col("trip_distance").isNotNull()).alias("checked_trips"),
        F.count_if(impossible).alias("impossible_trips"),
        F.avg("revenue_per_mile").alias("avg_revenue_per_mile"),
        F.avg(F.when(~impossible, F.col("revenue_per_mile"))).alias("plausible_revenue_per_mile"),
    )
