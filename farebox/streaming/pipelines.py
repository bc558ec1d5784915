"""Structured Streaming jobs over arriving monthly files.

Every job reads files as they arrive (file-stream sources record progress in
the checkpoint), and every sink is idempotent per micro-batch, so a restart
from the checkpoint neither repeats nor loses a file or row:

* ``start_landing_ingest`` -- landing notifications drive the batch loader,
  whose load log skips files already loaded;
* ``start_fact_stream`` -- the fact kept current by trip key with no
  high-water mark, late rows included (``MonthlyRecompute``);
* ``start_zone_hourly_stream`` -- hourly pickups and revenue per zone and
  fleet over deduplicated trips; a late row updates its own hour;
* ``start_quality_stream`` -- per-file quality counters; state is one row per
  file, so the state store stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.fares import RECONCILED
from farebox.functions.timecols import hour_bucket, month_text
from farebox.operators.facts import dedup_trips, enrich_fact, filter_revenue_trips
from farebox.operators.staging import stage_trips, union_fleets
from farebox.sources import raw
from farebox.sources.tables import FLEETS
from farebox.sources.warehouse import MONTH_COL
from farebox.streaming.monthly_state import MonthlyRecompute
from farebox.streaming.sinks import overwrite_partitions, trip_file_stream

LANDING_EVENT_SCHEMA = "file_name string, taxi_type string, landed_at timestamp_ntz"


def staged_stream(spark: SparkSession, arrivals_root: str, schemas: dict, max_files: int = 4) -> DataFrame:
    """Staged rows of both fleets as their files arrive below ``{arrivals_root}/{fleet}``."""
    return union_fleets(
        *[
            stage_trips(trip_file_stream(spark, f"{arrivals_root}/{fleet}", schemas[fleet], max_files), fleet)
            for fleet in FLEETS
        ]
    )


def _start(df: DataFrame, sink, checkpoint: str, name: str, mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.foreachBatch(sink)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


# ------------------------------------------------------------------ ingest

def start_landing_ingest(
    spark: SparkSession, events_path: str, landing_root: str, raw_paths: dict[str, str], checkpoint: str,
    max_files: int = 4,
) -> StreamingQuery:
    """Load landed files into the raw tables as landing notifications arrive.

    Each notification names one landed file; the micro-batch (a few
    notifications) is handed to the batch loader fleet by fleet, in landing
    order.  A replayed batch finds its files in the load log and does nothing.
    """
    events = spark.readStream.schema(LANDING_EVENT_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(events_path)

    def load(batch: DataFrame, batch_id: int) -> None:
        # a handful of notifications per batch, never trip rows
        rows = batch.orderBy(F.col("landed_at").asc_nulls_last(), "file_name").collect()
        for fleet in FLEETS:
            names = [r.file_name for r in rows if r.taxi_type == fleet]
            if names:
                raw.ingest_trips(spark, landing_root, fleet, raw_paths[fleet], names)

    return _start(events, load, checkpoint, "landing_ingest")


# -------------------------------------------------------------------- fact

def _fact_months(zones: DataFrame):
    def build(cands: DataFrame) -> DataFrame:
        fact = enrich_fact(dedup_trips(cands.drop(MONTH_COL)), zones, broadcast_zones=False)
        return fact.withColumn(MONTH_COL, month_text("pickup_datetime"))

    return build


def start_fact_stream(
    spark: SparkSession, staged: DataFrame, zones: DataFrame, fact_path: str, state_path: str, checkpoint: str
) -> StreamingQuery:
    """Merge fact-eligible staged rows into the month-partitioned fact by trip key.

    No high-water mark: a late row joins its own month.  A key seen again keeps
    the survivor the full build would pick among all its copies so far.
    """
    sink = MonthlyRecompute(spark, state_path, {fact_path: _fact_months(F.broadcast(zones))})
    return _start(filter_revenue_trips(staged), sink, checkpoint, "fact_upsert")


def zone_hourly_from_fact(fact: DataFrame) -> DataFrame:
    """Hourly pickups and revenue per pickup zone and fleet."""
    return fact.groupBy(
        hour_bucket("pickup_datetime").alias("window_start"), "pu_location_id", "taxi_type"
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("gross_revenue"))


def start_zone_hourly_stream(
    spark: SparkSession, staged: DataFrame, zones: DataFrame, out_path: str, state_path: str, checkpoint: str
) -> StreamingQuery:
    """Tumbling one-hour windows of deduplicated trips per pickup zone and fleet.

    Windows are recomputed for the months a batch touches, so late rows update
    their hour and no lateness bound ever drops a row.
    """
    fact_build = _fact_months(F.broadcast(zones))

    def build(cands: DataFrame) -> DataFrame:
        return zone_hourly_from_fact(fact_build(cands)).withColumn(MONTH_COL, month_text("window_start"))

    sink = MonthlyRecompute(spark, state_path, {out_path: build})
    return _start(filter_revenue_trips(staged), sink, checkpoint, "zone_hourly")


# ----------------------------------------------------------------- quality

def start_quality_stream(
    spark: SparkSession, staged: DataFrame, zones: DataFrame, out_path: str, checkpoint: str
) -> StreamingQuery:
    """Per-file counters: rows, invalid, unreconciled, orphan-zone and NULL-total rows.

    A streaming aggregation keyed by file (state: one row per file) in update
    mode; each batch rewrites the partitions of the files it updated.
    """
    ids = F.broadcast(zones.select("location_id").distinct())
    flagged = (
        staged.join(ids.select(F.col("location_id").alias("_pu"), F.lit(True).alias("_pu_ok")),
                    F.col("pu_location_id") == F.col("_pu"), "left")
        .join(ids.select(F.col("location_id").alias("_do"), F.lit(True).alias("_do_ok")),
              F.col("do_location_id") == F.col("_do"), "left")
    )
    orphan = (F.col("pu_location_id").isNotNull() & F.col("_pu_ok").isNull()) | (
        F.col("do_location_id").isNotNull() & F.col("_do_ok").isNull()
    )
    counts = flagged.groupBy("taxi_type", "_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_invalid_trip")).alias("invalid_rows"),
        F.count_if(F.col("reconciliation_status") != RECONCILED).alias("unreconciled_rows"),
        F.count_if(orphan).alias("orphan_zone_rows"),
        F.count_if(F.col("total_amount").isNull()).alias("null_total_rows"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch, out_path, "_source_file")

    return _start(counts, write, checkpoint, "quality_monitor", mode="update")
