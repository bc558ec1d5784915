"""Time expressions: durations, hour buckets, calendar parts and time slots.

Timestamps are wall-clock ``timestamp_ntz`` values; nothing here converts
zones.  ``date_trunc`` returns a zoned timestamp, so hour buckets are cast back
to ``timestamp_ntz`` (exact when the session zone is UTC, which every entry
point sets).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MORNING_RUSH = "morning_rush"
EVENING_RUSH = "evening_rush"
OVERNIGHT = "overnight"
OFF_PEAK = "off_peak"
TIME_SLOTS = (MORNING_RUSH, EVENING_RUSH, OVERNIGHT, OFF_PEAK)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trip_duration_min(pickup: str | Column, dropoff: str | Column) -> Column:
    """Whole minutes from pickup to dropoff, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _c(pickup), _c(dropoff))


def hour_bucket(ts: str | Column) -> Column:
    """Timestamp truncated to its hour, as ``timestamp_ntz``."""
    return F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")


def month_text(ts: str | Column) -> Column:
    """``YYYY-MM`` of a timestamp; NULL stays NULL."""
    return F.date_format(_c(ts), "yyyy-MM")


def classify_time_of_day(hour: str | Column) -> Column:
    """Hours 7-9 morning rush, 17-19 evening rush, 0-5 overnight, else off peak.

    A NULL hour is off peak.
    """
    h = _c(hour)
    return (
        F.when(h.between(7, 9), F.lit(MORNING_RUSH))
        .when(h.between(17, 19), F.lit(EVENING_RUSH))
        .when(h.between(0, 5), F.lit(OVERNIGHT))
        .otherwise(F.lit(OFF_PEAK))
    )


def weekday_num(ts: str | Column) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(_c(ts)).cast("bigint")


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name."""
    return F.date_format(_c(ts), "EEEE")


def is_weekend(ts: str | Column) -> Column:
    """TRUE on Saturday and Sunday, FALSE otherwise (NULL input included)."""
    return F.coalesce(F.dayofweek(_c(ts)).isin(1, 7), F.lit(False))


def time_attributes(hour_ts: str | Column) -> dict[str, Column]:
    """The hourly time dimension's attributes of an hour bucket."""
    h = _c(hour_ts)
    return {
        "hour_of_day": F.hour(h).cast("bigint"),
        "day_of_week_num": weekday_num(h),
        "day_of_week_name": weekday_name(h),
        "month": F.month(h).cast("bigint"),
        "year": F.year(h).cast("bigint"),
        "is_weekend": is_weekend(h),
        "time_slot": classify_time_of_day(F.hour(h)),
    }
