"""The landing area: monthly files per fleet and the manifest that lists them.

Layout: ``{landing_root}/{fleet}/{file_name}``, where ``file_name`` is a
Parquet file or a folder of Parquet parts (for example
``yellow/yellow_tripdata_2024-03.parquet``).  The manifest has one row per
fleet-month: ``file_name, taxi_type, period ('YYYY-MM'), published,
landed_at, column_names, column_types``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.joins import bounded_broadcast

DEFAULT_START = "2024-01"


def landed_path(landing_root: str, fleet: str, file_name: str) -> str:
    return f"{landing_root.rstrip('/')}/{fleet}/{file_name}"


def source_file_from_path(fleet: str, path_col: str = "_metadata.file_path"):
    """Landed file name of a scanned row: the path segment below the fleet folder."""
    return F.regexp_extract(F.col(path_col), f"/{fleet}/([^/]+)(/[^/]+)?$", 1)


def published(manifest: DataFrame) -> DataFrame:
    return manifest.where(F.col("published"))


def select_period_files(
    manifest: DataFrame, fleet: str, start: str = DEFAULT_START, end: str | None = None
) -> DataFrame:
    """Published files of ``fleet`` whose period lies in ``[start, end]`` (inclusive).

    Months not yet published are skipped; ``end=None`` means no upper bound.
    """
    cond = (F.col("taxi_type") == fleet) & (F.col("period") >= start)
    if end is not None:
        cond = cond & (F.col("period") <= end)
    return published(manifest).where(cond).select("file_name", "period", "landed_at")


def file_arrival_lag(manifest: DataFrame) -> DataFrame:
    """Per published file: days from the end of its month to its landing, and the
    number of files of later months, of either fleet, that landed before it.

    Two months first differ at one binary digit, where the later month has a 1.
    Files that agree up to a digit form a group; in landing order, a file with a 0
    there counts the earlier ones with a 1.  Over all digits this counts each pair
    once without ever forming pairs.
    """
    files = published(manifest).select("file_name", "taxi_type", "period", "landed_at")
    month_start = F.to_date(F.concat("period", F.lit("-01")))
    number = (F.year(month_start) * 12 + F.month(month_start)).cast("int")
    digits = files.select("*", number.alias("number"), F.explode(F.array(*map(F.lit, range(18)))).alias("digit"))
    is_one = F.expr("shiftright(number, digit) & 1")
    alike = Window.partitionBy("digit", F.expr("shiftright(number, digit + 1)")).orderBy(F.col("landed_at").asc_nulls_last(), "file_name")
    earlier = F.sum(is_one).over(alike.rowsBetween(Window.unboundedPreceding, -1))
    return (
        digits.withColumn("earlier", F.when(is_one == 0, earlier))
        .groupBy("file_name", "taxi_type", "period", "landed_at")
        .agg(F.coalesce(F.sum("earlier"), F.lit(0)).cast("bigint").alias("newer_files_before"))
        .select(
            "file_name",
            "taxi_type",
            "period",
            "landed_at",
            F.datediff(F.to_date("landed_at"), F.add_months(month_start, 1)).cast("bigint").alias("lag_days"),
            "newer_files_before",
        )
    )


def loaded_file_names(raw: DataFrame) -> DataFrame:
    """Distinct file names present in a raw table (one row per file)."""
    return raw.select("_source_file").where(F.col("_source_file").isNotNull()).distinct()


def pending_files(manifest: DataFrame, raw_by_fleet: dict[str, DataFrame]) -> DataFrame:
    """Published files that the raw table of their fleet holds no row for.

    A file counts as loaded if raw holds any row with its exact name.  The set
    of loaded names has one row per file, so it is broadcast after a size check.
    """
    parts = []
    for fleet, raw in raw_by_fleet.items():
        incoming = published(manifest).where(F.col("taxi_type") == fleet)
        names = bounded_broadcast(loaded_file_names(raw).withColumnRenamed("_source_file", "file_name"))
        parts.append(incoming.join(names, "file_name", "left_anti"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("file_name", "taxi_type", "landed_at")


def scan_period_range(
    spark: SparkSession, landing_root: str, fleet: str, start: str = DEFAULT_START, end: str | None = None
) -> list[str]:
    """Names of the fleet's landed monthly files for months in ``[start, end]``,
    in month order, taken from a listing of the landing folder.

    Only files that actually landed are returned, so a month not yet published
    is skipped rather than failing the load.  Lists directory metadata only.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{landing_root.rstrip('/')}/{fleet}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    pattern = re.compile(rf"^{re.escape(fleet)}_tripdata_(\d{{4}}-\d{{2}})\.parquet$")
    found = []
    for st in fs.listStatus(folder):
        m = pattern.match(st.getPath().getName())
        if m and m.group(1) >= start and (end is None or m.group(1) <= end):
            found.append((m.group(1), st.getPath().getName()))
    return [name for _, name in sorted(found)]
