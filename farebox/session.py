"""Session settings every job relies on."""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Trip times are zone-less wall-clock values; Spark evaluates minute
    differences and hour truncation through the session zone, which must not
    shift them around daylight-saving changes.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare_session(spark: SparkSession) -> None:
    """Session options every job relies on (UTC).

    Spark's map-side ``WindowGroupLimit`` stays on: before the dedup shuffle
    it keeps one row per trip key and input partition, so a key with a huge
    number of repeated submissions cannot pile its rows onto one task.
    """
    use_utc(spark)


def job(fn):
    """Mark a ``(spark, data_dir, ...)`` function as a job: prepares the session first."""

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        prepare_session(spark)
        return fn(spark, data_dir, *args, **kwargs)

    return run
