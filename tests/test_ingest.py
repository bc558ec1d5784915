"""Manifest jobs (file selection, schema evolution, alignment) and the raw loader."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import  LongType
from farebox.sources import raw


def _land(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/yellow/{name}")


def test_loader_is_idempotent_and_resumes(spark, tmp_path):
    # made-up landed files: one 2024 file, one 2025 file with a new column and int codes
    root = str(tmp_path / "landing")
    jan = "yellow_tripdata_2024-01.parquet"
    feb = "yellow_tripdata_2025-02.parquet"
    _land(spark, root, jan, [(1, dt.datetime(2024, 1, 5, 8), 2.5)],
          "VendorID bigint, tpep_pickup_datetime timestamp_ntz, fare_amount double")
    _land(spark, root, feb, [(2, dt.datetime(2025, 2, 1, 9), 3.5, 0.75)] * 2,
          "vendorid int, tpep_pickup_datetime timestamp_ntz, fare_amount double, cbd_congestion_fee double")
    raw_path = str(tmp_path / "raw")
    assert raw.ingest_trips(spark, root, "yellow", raw_path, [jan]) == [jan]
    assert raw.ingest_trips(spark, root, "yellow", raw_path, [jan, feb]) == [feb]
    assert raw.ingest_trips(spark, root, "yellow", raw_path, [jan, feb]) == []
    table = raw.read_raw(spark, raw_path)
    assert [f.name for f in table.schema.fields][:4] == ["VendorID", "tpep_pickup_datetime", "fare_amount", "cbd_congestion_fee"]
    assert table.schema["VendorID"].dataType == LongType()
    rows = sorted(table.select("VendorID", "cbd_congestion_fee", "_source_file").collect(), key=str)
    assert [(r.VendorID, r.cbd_congestion_fee) for r in rows] == [(1, None), (2, 0.75), (2, 0.75)]


def test_stopped_load_is_redone_without_doubling(spark, tmp_path):
    root = str(tmp_path / "landing")
    name = "yellow_tripdata_2024-03.parquet"
    _land(spark, root, name, [(1, dt.datetime(2024, 3, 1), 2.0)] * 2,
          "VendorID bigint, tpep_pickup_datetime timestamp_ntz, fare_amount double")
    raw_path = str(tmp_path / "raw")
    raw.ingest_trips(spark, root, "yellow", raw_path, [name])
    # a stopped load: the data landed again, but the load log never recorded it
    log = os.path.join(raw_path, raw.LOG_DIR)
    for f in os.listdir(log):
        if f.endswith(".parquet"):
            os.remove(os.path.join(log, f))
    assert raw.ingest_trips(spark, root, "yellow", raw_path, [name]) == [name]
    assert raw.read_raw(spark, raw_path).where(F.col("_source_file") == name).count() == 2


def test_period_scan_lists_only_landed_months_in_range(spark, tmp_path):
    root = str(tmp_path / "landing")
    for month in ("2024-01", "2024-02", "2024-04", "2025-07"):
        _land(spark, root, f"yellow_tripdata_{month}.parquet", [(1, dt.datetime(2024, 1, 1), 1.0)],
              "VendorID bigint, tpep_pickup_datetime timestamp_ntz, fare_amount double")
    from farebox.sources.landing import scan_period_range

    names = scan_period_range(spark, root, "yellow", "2024-01", "2025-06")
    assert names == ["yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-02.parquet",
                     "yellow_tripdata_2024-04.parquet"]
    raw_path = str(tmp_path / "raw")
    assert raw.ingest_period(spark, root, "yellow", raw_path, "2024-01", "2025-06") == names
    assert raw.ingest_period(spark, root, "yellow", raw_path, "2024-01", "2025-06") == []


def test_newer_file_first_still_gives_null_fee_in_raw_and_zero_in_staging(spark, tmp_path):
    from farebox.operators.staging import stage_yellow

    root = str(tmp_path / "landing")
    new, old = "yellow_tripdata_2025-01.parquet", "yellow_tripdata_2024-12.parquet"
    _land(spark, root, new, [(1, dt.datetime(2025, 1, 2), 5.0, 0.75)],
          "VendorID bigint, tpep_pickup_datetime timestamp_ntz, fare_amount double, cbd_congestion_fee double")
    _land(spark, root, old, [(1, dt.datetime(2024, 12, 2), 5.0)],
          "VendorID bigint, tpep_pickup_datetime timestamp_ntz, fare_amount double")
    raw_path = str(tmp_path / "raw")
    raw.ingest_trips(spark, root, "yellow", raw_path, [new, old])
    table = raw.read_raw(spark, raw_path)
    fees = {r._source_file: r.cbd_congestion_fee for r in table.select("_source_file", "cbd_congestion_fee").collect()}
    assert fees == {new: 0.75, old: None}
    staged = {r._source_file: r.cbd_congestion_fee for r in stage_yellow(table).select("_source_file", "cbd_congestion_fee").collect()}
    assert staged == {new: 0.75, old: 0.0}
