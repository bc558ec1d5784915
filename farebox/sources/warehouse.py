"""Views, month-partitioned tables and their folders.

Month-partitioned tables carry a ``pickup_month`` (``YYYY-MM``) directory
level.  Rewrites of some months use dynamic partition overwrite, which replaces
exactly the partitions present in the written rows and leaves the others
byte-for-byte untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.timecols import month_text

MONTH_COL = "pickup_month"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazily computed relation by name (staging, the union), storing nothing."""
    df.createOrReplaceTempView(name)
    return df


def with_pickup_month(df: DataFrame, ts_col: str = "pickup_datetime") -> DataFrame:
    return df.withColumn(MONTH_COL, month_text(ts_col))


def balanced(df: DataFrame, *folders: str) -> DataFrame:
    """Rows dealt by the folders they go to, before a partitioned write.

    Otherwise each task writes a file of its own into every folder it has rows for.
    Spark joins small shares and splits large ones at run time, so the number of
    files follows the size of the data, and a very large month is no bottleneck.
    """
    return df.hint("rebalance", *folders)


def dealt_by_month(df: DataFrame, ts_col: str = "pickup_datetime") -> DataFrame:
    """Rows dealt by pickup month, as ``write_month_partitioned`` takes them with ``dealt``."""
    return balanced(with_pickup_month(df, ts_col), MONTH_COL).drop(MONTH_COL)


def write_month_partitioned(df: DataFrame, path: str, ts_col: str = "pickup_datetime", dealt: bool = False) -> None:
    """Rewrite a whole month-partitioned table.

    ``dealt`` rows lie together by month already, as those of another such table do,
    and are written without a shuffle.
    """
    rows = with_pickup_month(df if dealt else dealt_by_month(df, ts_col), ts_col)
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy(MONTH_COL).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """An empty folder, used as a mark that outlives the session."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def drop_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run made itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders in ``path``, oldest first; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [x for x in fs.listStatus(hpath) if x.isDirectory()] if fs.exists(hpath) else []
    return [x.getPath().toString() for x in sorted(found, key=lambda x: x.getModificationTime())]


HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def partition_values(spark: SparkSession, path: str, col: str = MONTH_COL) -> list[str]:
    """Non-NULL values of a table's first partition level, from directory names.

    Lists one directory level of metadata; reads no rows.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    prefix = f"{col}="
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):] != HIVE_NULL:
            out.append(name[len(prefix):])
    return out
