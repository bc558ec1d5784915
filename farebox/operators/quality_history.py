"""Results of the quality checks per month, kept current as data changes.

Staged rows belong to the month of their file, fact rows to their pickup month.
Equal trip ids have equal pickups, so uniqueness can be checked month by month as
well.  Results are stored per table and month together with a fingerprint of the
month's files; a later run reads only months whose files have changed.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.timecols import month_text
from farebox.operators import quality
from farebox.operators.audits import file_month
from farebox.operators.incremental import in_months, read_fact_table
from farebox.operators.staging import stage_trips
from farebox.sources import raw
from farebox.sources.warehouse import HIVE_NULL, MONTH_COL, table_exists

#: Checks that concern a row as a whole are listed without a column.
RULES = ("not_null", "unique", "relationships", "accepted_values")

RESULT_COLUMNS = ("month", "target", "rule", "column_name", "checked_rows", "violations", "status")
_STORED = (
    "month string, rule string, column_name string, checked_rows bigint, violations bigint, status string, "
    "made_from string, target string, part string"
)


def month_fingerprints(spark: SparkSession, path: str, pattern: str) -> dict[str | None, str]:
    """Per month, a hash of the table's files; ``pattern`` finds the month in their paths.  Reads no rows."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found: dict[str | None, list[str]] = {}
    while files.hasNext():
        file = files.next()
        inside = file.getPath().toString().split(path.rstrip("/").rsplit("/", 1)[-1], 1)[-1]
        if inside.startswith(f"/{MONTH_COL}=") and inside.endswith(".parquet"):
            month = re.search(pattern, inside)
            month = None if month is None or month[1] == HIVE_NULL else month[1]
            found.setdefault(month, []).append(f"{inside}:{file.getLen()}:{file.getModificationTime()}")
    return {month: hashlib.sha1("\n".join(sorted(names)).encode()).hexdigest() for month, names in found.items()}


def monthly_results(rows: DataFrame, target: str, zones: DataFrame) -> DataFrame:
    """All checks of one table per ``month`` of its rows, in one pass."""
    fleet = target.removeprefix("stg_")
    checks = quality.fact_checks() if target == "fct_trips" else quality.staging_checks(fleet)
    checks += [c for c in quality.business_checks() if c.target == target]
    if target == "fct_trips":
        # One row of each repeated id stands for it, as the report counts ids, not rows.
        same = Window.partitionBy("month", "trip_id").orderBy("trip_id")
        rows = rows.withColumn("_copy", F.when(F.col("trip_id").isNotNull(), F.row_number().over(same)))
    else:
        rows = quality.with_zone_flags(rows, zones)
    counted = rows.groupBy("month").agg(
        F.count("*").alias("checked_rows"),
        *[F.count_if(F.col("_copy") == 2 if c.violation is None else c.violation).alias(f"c{i}") for i, c in enumerate(checks)],
    )
    results = []
    for i, check in enumerate(checks):
        rule = next((r for r in RULES if check.name.startswith(r)), None)
        results.append(
            F.struct(
                F.lit(rule or check.name).alias("rule"),
                F.lit(check.column if rule else None).cast("string").alias("column_name"),
                F.col(f"c{i}").alias("violations"),
                F.when(F.col(f"c{i}") == 0, "pass").otherwise("warn" if check.severity == "warn" else "fail").alias("status"),
            )
        )
    return counted.select("month", "checked_rows", F.inline(F.array(*results)))


def refresh_quality_history(spark: SparkSession, raw_paths: dict[str, str], fact_path: str, zones: DataFrame, root: str) -> dict[str, list]:
    """Check the months that are new or changed since the last run; returns them per table.

    Results are stored below ``root``, a folder per table and month, so a stopped run
    leaves whole months and the next one does the rest.
    """
    in_file, in_fact = r"_source_file=[^/]*?(\d{4}-\d{2})\.parquet", rf"{MONTH_COL}=([^/]+)"
    now = {f"stg_{fleet}": month_fingerprints(spark, path, in_file) for fleet, path in raw_paths.items()}
    now["fct_trips"] = month_fingerprints(spark, fact_path, in_fact)
    stored: dict[str, dict] = {}
    if table_exists(spark, f"{root}/results"):
        for row in _stored_results(spark, root).select("target", "month", "made_from").distinct().collect():
            stored.setdefault(row.target, {})[row.month] = row.made_from
    changed = {t: [m for m, made_from in months.items() if stored.get(t, {}).get(m) != made_from] for t, months in now.items()}
    for target, months in changed.items():
        if not months:
            continue
        if target == "fct_trips":
            rows = read_fact_table(spark, fact_path).where(in_months(months)).withColumn("month", month_text("pickup_datetime"))
        else:
            fleet = target.removeprefix("stg_")
            trips = raw.read_raw(spark, raw_paths[fleet]).withColumn("month", file_month()).where(in_months(months, "month"))
            rows = stage_trips(trips, fleet).withColumn("month", file_month())
        # A month may have lost all its rows; a row of its own then takes the place of its earlier results.
        checked = spark.createDataFrame([(m, 0, now[target][m]) for m in months], "month string, checked_rows long, made_from string")
        results = monthly_results(rows, target, zones).unionByName(checked.drop("made_from"), allowMissingColumns=True)
        made_from = F.broadcast(checked.select(F.col("month").alias("of"), "made_from"))
        (
            results.join(made_from, F.col("month").eqNullSafe(F.col("of")))
            .drop("of")
            .withColumns({"target": F.lit(target), "part": F.coalesce("month", F.lit("none"))})
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("target", "part")
            .parquet(f"{root}/results")
        )
    return changed


def _stored_results(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(f"{root}/results")


def quality_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored results: one row per check and month in which its table has rows."""
    return _stored_results(spark, root).where("checked_rows > 0").select(*RESULT_COLUMNS)
