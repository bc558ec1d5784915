"""Tables under fixed names whose new versions replace the old ones all at once.

Each table ``{root}/{name}`` has two places.  A run writes new versions to the
places that are not in use, then publishes them together with one small file that
says which place is current.  Until that file stands there, readers see the
earlier versions, also if the run stops or decides not to publish; afterwards
they see only new ones.  The place of a replaced version is used again by the run
after, so a table never takes more than twice its size.  One run at a time writes
to a root.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.warehouse import MONTH_COL, write_month_partitioned

_LOG = "_releases"


def _hadoop(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _latest(spark: SparkSession, root: str) -> tuple[int, dict[str, dict[str, str]]]:
    fs, folder = _hadoop(spark, f"{root}/{_LOG}")
    names = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit()]
    if not numbers:
        return 0, {}
    stream = fs.open(_hadoop(spark, f"{root}/{_LOG}/{max(numbers):08d}.json")[1])
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return max(numbers), json.loads(text)


def published_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Names of the published tables and what each was made from."""
    return {name: entry["made_from"] for name, entry in _latest(spark, root)[1].items()}


def read_released(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published version of a table."""
    entry = _latest(spark, root)[1].get(name)
    if entry is None:
        raise FileNotFoundError(f"no published table {name} in {root}")
    return _read(spark, f"{root}/{name}/{entry['place']}")


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(MONTH_COL)


class Release:
    """New versions of some tables, not yet visible to readers.

    ``made_from`` is kept with the tables, for example to tell whether their
    inputs have changed since.
    """

    def __init__(self, spark: SparkSession, root: str, made_from: str = ""):
        self.spark, self.root, self.made_from = spark, root.rstrip("/"), made_from
        self.number, self.current = _latest(spark, self.root)
        self.new: dict[str, dict[str, str]] = {}

    def write(self, name: str, df: DataFrame, by_month: bool = False) -> DataFrame:
        """Write the next version of a table and return it read back.

        Rows of a table kept ``by_month`` come dealt by pickup month.
        """
        place = "b" if self.current.get(name, {}).get("place") == "a" else "a"
        path = f"{self.root}/{name}/{place}"
        if by_month:
            write_month_partitioned(df, path, dealt=True)
        else:
            df.write.mode("overwrite").parquet(path)
        self.new[name] = {"place": place, "made_from": self.made_from}
        return _read(self.spark, path)

    def publish(self) -> None:
        """Make all written versions current; tables that weren't written stay as they are."""
        fs, draft = _hadoop(self.spark, f"{self.root}/{_LOG}/draft-{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(json.dumps(self.current | self.new).encode())
        out.close()
        if not fs.rename(draft, _hadoop(self.spark, f"{self.root}/{_LOG}/{self.number + 1:08d}.json")[1]):
            raise RuntimeError(f"another run has published to {self.root} since this one began")
        self.number, self.current, self.new = self.number + 1, self.current | self.new, {}
