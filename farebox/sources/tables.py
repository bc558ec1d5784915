"""Readers for the input tables and a shared-storage workspace for outputs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

YELLOW = "yellow"
GREEN = "green"
FLEETS = (YELLOW, GREEN)

TRIP_TABLES = {YELLOW: "yellow_trips", GREEN: "green_trips"}
ZONES_TABLE = "taxi_zones"
LANDING_TABLE = "landing_files"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_trips(spark: SparkSession, data_dir: str, fleet: str) -> DataFrame:
    return read_table(spark, data_dir, TRIP_TABLES[fleet])


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONES_TABLE)


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_TABLE)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Outputs, checkpoints and stream progress all live below it so that any
    executor can read them back after a loss.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for outputs"
        )
    return path.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job's tables."""
    return f"{shared_dir(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"


def input_fingerprint(spark: SparkSession, data_dir: str, names) -> str:
    """Hash of the listed tables' files (path, size, modification time).

    Changes whenever any input file is added, removed or rewritten, so a table
    derived from these inputs can be reused while the fingerprint holds.
    Only file metadata is listed; no rows are read.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in sorted(names):
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            entries.append(f"{name}:missing")
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]
