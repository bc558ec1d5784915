"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast; larger ones are left to the
# planner (sort-merge or adaptive re-planning).
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_zone(trips: DataFrame, zones: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Left-join borough and zone for one zone-id role (pickup or dropoff).

    Unmatched and NULL ids keep their trip with NULL borough and zone.
    """
    z = zones.select(
        F.col("location_id").alias(f"_{prefix}_id"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone").alias(f"{prefix}_zone"),
    )
    return trips.join(z, F.col(id_col) == F.col(f"_{prefix}_id"), "left").drop(f"_{prefix}_id")
