"""The append-only raw trip tables and their idempotent loader.

Raw is partitioned by ``pickup_month`` and then ``_source_file``, so every
landed file owns its own partitions.  A load:

1. skips files named in the load log (``_ingest_log`` under the table; Spark's
   readers ignore folders starting with ``_``);
2. reads each pending file's footer schema and evolves the raw schema
   (case-insensitive names, new columns appended, types kept);
3. scans the pending files in one read per distinct file schema, tags rows
   with their file name from ``_metadata.file_path`` and aligns them to the
   raw schema;
4. writes with dynamic partition overwrite, which replaces exactly the
   (month, file) partitions of the files being loaded;
5. appends the files to the load log.

A stop anywhere before step 5 leaves the file unlogged; the next run loads it
again and step 4 replaces whatever partial partitions the stopped run left.
A stop after step 5 leaves nothing to redo.  Either way the table ends equal
to one uninterrupted load.  The log is the raw table's own commit record; one
writer per table is assumed.

A publisher may issue a file again with corrections.  The new issue gets
partitions of its own, named ``{file_name}#{issue}``, and readers see only the
latest issue in the log.  Replaced rows thus stay in the table for audits.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.functions.timecols import month_text
from farebox.operators.staging import FLEET_SPECS
from farebox.sources.landing import landed_path, source_file_from_path
from farebox.sources.schema_evolution import align_to_schema, evolve_schema
from farebox.sources.warehouse import MONTH_COL, balanced, table_exists

LOG_DIR = "_ingest_log"
LOG_SCHEMA = "file_name string, batch_id string, raw_schema string"


def _log_path(raw_path: str) -> str:
    return f"{raw_path.rstrip('/')}/{LOG_DIR}"


def read_load_log(spark: SparkSession, raw_path: str) -> DataFrame:
    if not table_exists(spark, _log_path(raw_path)):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(_log_path(raw_path))


def loaded_files(spark: SparkSession, raw_path: str) -> set[str]:
    """Names of files whose load completed (one row per file, bounded by the file count)."""
    return {r.file_name for r in read_load_log(spark, raw_path).select("file_name").distinct().collect()}


def _issues(spark: SparkSession, raw_path: str) -> dict[str, list[str]]:
    """Each file's issues in the order they were loaded (one short list per file)."""
    found: dict[str, list[str]] = {}
    for row in read_load_log(spark, raw_path).select("batch_id", "file_name").distinct().orderBy("batch_id").collect():
        found.setdefault(row.file_name.split("#")[0], []).append(row.file_name)
    return found


def current_raw_schema(spark: SparkSession, raw_path: str) -> StructType | None:
    """The raw schema recorded by the latest completed load, if any."""
    log = read_load_log(spark, raw_path)
    row = log.orderBy(F.col("batch_id").desc()).select("raw_schema").limit(1).collect()
    return StructType.fromJson(json.loads(row[0].raw_schema)) if row else None


def raw_table_schema(schema: StructType) -> StructType:
    """Data columns plus the two partition columns, as the table is read."""
    names = {f.name.lower() for f in schema.fields}
    extra = [StructField(n, StringType()) for n in ("_source_file", MONTH_COL) if n.lower() not in names]
    return StructType(list(schema.fields) + extra)


def _stored_rows(spark: SparkSession, raw_path: str) -> DataFrame:
    schema = current_raw_schema(spark, raw_path)
    if schema is None:
        raise FileNotFoundError(f"no completed load in {raw_path}")
    return spark.read.schema(raw_table_schema(schema)).option("basePath", raw_path).parquet(raw_path)


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table with its evolved schema; older files read NULL for newer columns."""
    rows = _stored_rows(spark, raw_path)
    replaced = [name for names in _issues(spark, raw_path).values() for name in names[:-1]]
    if not replaced:
        return rows
    rows = rows.where(~F.col("_source_file").isin(replaced))
    return rows.withColumn("_source_file", F.substring_index("_source_file", "#", 1))


def read_all_issues(spark: SparkSession, raw_path: str, file_name: str) -> DataFrame:
    """Rows of every issue of one file, replaced ones included."""
    names = _issues(spark, raw_path).get(file_name, [])
    return _stored_rows(spark, raw_path).where(F.col("_source_file").isin(names))


def scan_trip_files(spark: SparkSession, paths: list[str], fleet: str) -> DataFrame:
    """Read landed files that share one schema, tagging each row with its file name."""
    df = spark.read.parquet(*paths)
    data_cols = [c for c in df.columns if c.lower() != "_source_file"]
    return df.select(*[F.col(f"`{c}`") for c in data_cols], source_file_from_path(fleet).alias("_source_file"))


def ingest_trips(
    spark: SparkSession,
    landing_root: str,
    fleet: str,
    raw_path: str,
    file_names: list[str],
    batch_size: int | None = None,
) -> list[str]:
    """Load the named landed files of ``fleet`` into the raw table at ``raw_path``.

    ``file_names`` come in landing order (the order new columns are appended
    in).  Files already in the load log are skipped, so rerunning changes
    nothing.  ``batch_size`` loads that many files per commit (all at once when
    None).  Returns the names loaded by this call.
    """
    done = loaded_files(spark, raw_path)
    pending = [f for f in file_names if f not in done]
    step = batch_size or max(len(pending), 1)
    loaded: list[str] = []
    for i in range(0, len(pending), step):
        batch = pending[i : i + step]
        _load_batch(spark, landing_root, fleet, raw_path, batch)
        loaded.extend(batch)
    return loaded


def load_reissued_file(spark: SparkSession, landing_root: str, fleet: str, raw_path: str, file_name: str, issue: str) -> bool:
    """Load a file that was issued again; its rows take the place of all earlier issues.

    ``issue`` tells issues of the file apart, for example by date.  Returns False
    if the table holds this issue already.
    """
    if f"{file_name}#{issue}" in loaded_files(spark, raw_path):
        return False
    _load_batch(spark, landing_root, fleet, raw_path, [file_name], f"#{issue}")
    return True


def ingest_period(
    spark: SparkSession, landing_root: str, fleet: str, raw_path: str, start: str = "2024-01", end: str | None = None
) -> list[str]:
    """The whole load for a month range: list the landed files, skip loaded ones, load the rest."""
    from farebox.sources.landing import scan_period_range

    return ingest_trips(spark, landing_root, fleet, raw_path, scan_period_range(spark, landing_root, fleet, start, end))


def _load_batch(spark: SparkSession, landing_root: str, fleet: str, raw_path: str, batch: list[str], suffix: str = "") -> None:
    paths = {name: landed_path(landing_root, fleet, name) for name in batch}
    # footer schemas only: no rows are read here
    file_schemas = {name: spark.read.parquet(p).schema for name, p in paths.items()}
    current = current_raw_schema(spark, raw_path)
    incoming = [StructType([f for f in s.fields if f.name.lower() != "_source_file"]) for s in file_schemas.values()]
    target = evolve_schema(current, incoming)

    groups: dict[str, list[str]] = {}
    for name, schema in file_schemas.items():
        groups.setdefault(schema.json(), []).append(paths[name])
    with_file = StructType(list(target.fields) + [StructField("_source_file", StringType())])
    parts = [align_to_schema(scan_trip_files(spark, ps, fleet), with_file) for ps in groups.values()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)

    rows = rows.withColumn(MONTH_COL, month_text(FLEET_SPECS[fleet].pickup))
    (
        balanced(rows.withColumn("_source_file", F.concat("_source_file", F.lit(suffix))), MONTH_COL, "_source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_COL, "_source_file")
        .parquet(raw_path)
    )
    batch_id = f"{_now_id()}-{uuid.uuid4().hex[:8]}"
    log_load(spark, raw_path, [name + suffix for name in batch], target, batch_id)


def log_load(spark: SparkSession, raw_path: str, names: list[str], schema: StructType, batch_id: str) -> None:
    """Record files whose rows are in the raw table; only logged files count as loaded."""
    rows = [(name, batch_id, schema.json()) for name in names]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(raw_path))


def _now_id() -> str:
    import datetime as dt

    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def raw_summary(raw: DataFrame, pickup_col: str) -> DataFrame:
    """One row per (file, pickup month) with the smallest pickup and the row count."""
    return raw.groupBy("_source_file", F.col(MONTH_COL).alias("pickup_month")).agg(
        F.min(pickup_col).alias(pickup_col), F.count(F.lit(1)).alias("row_count")
    ).select("_source_file", pickup_col, "pickup_month", "row_count")
