"""Model-build jobs: staging, dimensions, the fact and the marts.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``{name}.parquet``.  Dimensions and marts are published under fixed
names, where each run replaces the tables of the one before, and are returned
read back.
"""

from __future__ import annotations

import concurrent.futures as cf
import hashlib
import inspect
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.operators import dimensions, facts, marts, staging
from farebox.schemas import struct
from farebox.session import job
from farebox.sources import warehouse
from farebox.sources.releases import Release, published_tables, read_released
from farebox.sources.tables import (
    FLEETS,
    GREEN,
    TRIP_TABLES,
    YELLOW,
    ZONES_TABLE,
    input_fingerprint,
    read_trips,
    read_zones,
    shared_dir,
)


FACT_SCHEMA = struct(facts.FACT_COLUMNS)
FACT_TABLE_SCHEMA = StructType(FACT_SCHEMA.fields + [StructField(warehouse.MONTH_COL, StringType())])


# ---------------------------------------------------------------- staging

def staged_fleet(spark: SparkSession, data_dir: str, fleet: str) -> DataFrame:
    return staging.stage_trips(read_trips(spark, data_dir, fleet), fleet)


def staged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.union_fleets(*[staged_fleet(spark, data_dir, f) for f in FLEETS])


@job
def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow raw rows staged: renamed, decoded, reconciled and flagged; none dropped."""
    return staged_fleet(spark, data_dir, YELLOW)


@job
def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green raw rows staged like yellow, with trip type and no airport fee."""
    return staged_fleet(spark, data_dir, GREEN)


@job
def union_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fleets' staged rows stacked; repeats stay."""
    return staged_union(spark, data_dir)


# ------------------------------------------------------------- dimensions

def tables_root(spark: SparkSession, data_dir: str) -> str:
    """Where the dimensions and marts of these input tables are published."""
    return f"{shared_dir(spark)}/farebox/tables/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def publish(spark: SparkSession, data_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Replace one published table and return it read back."""
    release = Release(spark, tables_root(spark, data_dir), published_fact_root(spark, data_dir))
    written = release.write(name, table)
    release.publish()
    return written


def zones_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_zones(read_zones(spark, data_dir))


@job
def build_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone dimension in full and return it read back."""
    return publish(spark, data_dir, "dim_zones", zones_dimension(spark, data_dir))


@job
def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly time dimension in full and return it read back."""
    return publish(spark, data_dir, "dim_time", dimensions.dim_time(staged_union(spark, data_dir)))


# ------------------------------------------------------------------- fact

def fact_plan(spark: SparkSession, data_dir: str, by_month: bool = False) -> DataFrame:
    """The fact as a lazy plan over the input tables (nothing written)."""
    return facts.fact_trips(staged_union(spark, data_dir), zones_dimension(spark, data_dir), by_month=by_month)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """A month-partitioned fact table, as its 34 columns."""
    return (
        spark.read.schema(FACT_TABLE_SCHEMA)
        .option("basePath", path)
        .parquet(path)
        .select(*facts.FACT_NAMES)
    )


def write_fact(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write a fact whose rows are dealt by pickup month, and read it back."""
    warehouse.write_month_partitioned(fact, path, dealt=True)
    return read_fact(spark, path)


def _fact_code_version() -> str:
    """Hash of the source that defines the fact and the marts, so a code change rebuilds them."""
    from farebox import functions as fn_pkg
    from farebox.functions import codes, fares, keys, ratios, timecols
    from farebox.operators import joins

    digest = hashlib.sha1()
    for mod in (facts, marts, staging, dimensions, joins, codes, fares, keys, ratios, timecols, fn_pkg):
        digest.update(inspect.getsource(mod).encode())
    return digest.hexdigest()[:12]


def published_fact_root(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the fact builds for exactly these input files and this code."""
    fp = input_fingerprint(spark, data_dir, [*TRIP_TABLES.values(), ZONES_TABLE])
    return f"{shared_dir(spark)}/farebox/published/fct_trips-{fp}-{_fact_code_version()}"


def _latest_complete_build(spark: SparkSession, root: str) -> str | None:
    """Newest build folder under ``root`` whose write committed (has ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hroot):
        return None
    builds = []
    for st in fs.listStatus(hroot):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            builds.append((st.getModificationTime(), st.getPath().toString()))
    return max(builds)[1] if builds else None


@job
def build_fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the fact, written partitioned by pickup month, read back.

    Each build goes to a new folder under a fingerprint of its input files, so
    the marts, checks and reports over the same inputs can read it instead of
    rebuilding it, and readers of an earlier build keep their files.
    """
    path = f"{published_fact_root(spark, data_dir)}/build-{uuid.uuid4().hex[:12]}"
    return write_fact(spark, fact_plan(spark, data_dir, by_month=True), path)


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest published fact for these inputs, building one when none exists.

    A build that stopped before its commit has no ``_SUCCESS`` marker and is
    never read.
    """
    path = _latest_complete_build(spark, published_fact_root(spark, data_dir))
    if path is not None:
        return read_fact(spark, path)
    return build_fct_trips(spark, data_dir)


# ------------------------------------------------------------------ marts

def _mart_job(name: str):
    build = marts.MARTS[name]

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return publish(spark, data_dir, name, build(fact_table(spark, data_dir)))

    run.__name__ = name
    run.__doc__ = f"Rewrite ``{name}`` in full from the published fact and return it read back."
    return job(run)


mart_zone_demand = _mart_job("mart_zone_demand")
mart_revenue = _mart_job("mart_revenue")
mart_driver_performance = _mart_job("mart_driver_performance")
mart_demand_patterns = _mart_job("mart_demand_patterns")
mart_customer_behavior = _mart_job("mart_customer_behavior")


def mart_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A published mart, built first if there is none for the present inputs."""
    root = tables_root(spark, data_dir)
    if published_tables(spark, root).get(name) == published_fact_root(spark, data_dir):
        return read_released(spark, root, name)
    return publish(spark, data_dir, name, marts.MARTS[name](fact_table(spark, data_dir)))


@job
def zone_demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship mart as a lazy plan (no write)."""
    return marts.mart_zone_demand(fact_plan(spark, data_dir))


# -------------------------------------------------------------- all models

MODEL_ORDER = (
    "dim_zones",
    "dim_time",
    "fct_trips",
    "mart_zone_demand",
    "mart_revenue",
    "mart_driver_performance",
    "mart_demand_patterns",
    "mart_customer_behavior",
)


def _run_all(tasks: dict) -> dict:
    """Run independent Spark actions concurrently; re-raise the first failure."""
    with cf.ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


@job
def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, then write both dimensions and the fact, then the five marts.

    Models of one stage are independent and run as concurrent Spark jobs;
    marts start only once the fact is written and read only the written
    fact.  A failing model raises, and readers keep all earlier tables; otherwise
    they see all new ones at once.  Returns one row per model with its row count.
    """
    for fleet in FLEETS:
        warehouse.publish_view(staged_fleet(spark, data_dir, fleet), f"stg_{fleet}_tripdata")
    staged = warehouse.publish_view(staged_union(spark, data_dir), "int_trips_unioned")
    release = Release(spark, tables_root(spark, data_dir), published_fact_root(spark, data_dir))
    zones = zones_dimension(spark, data_dir)
    tables = _run_all(
        {
            "dim_zones": lambda: release.write("dim_zones", zones),
            "dim_time": lambda: release.write("dim_time", dimensions.dim_time(staged)),
            "fct_trips": lambda: release.write("fct_trips", facts.fact_trips(staged, zones, by_month=True), by_month=True),
        }
    )
    fact = tables["fct_trips"]
    tables |= _run_all({name: lambda name=name, build=build: release.write(name, build(fact)) for name, build in marts.MARTS.items()})
    release.publish()
    rows = [(name, tables[name].count()) for name in MODEL_ORDER]
    return spark.createDataFrame(rows, "model string, row_count bigint")
