"""Stream state kept as month-partitioned tables instead of in the state store.

Exactly-once dedup over an unbounded stream, with no lateness bound, needs to
remember every trip key ever seen.  Holding that in the state store would grow
without limit on a few executors; here each micro-batch appends its fact
candidates to a ``candidates`` table partitioned by pickup month and batch id,
then recomputes the outputs of just the months that batch touched from all
candidates of those months.  Work per batch is proportional to the touched
months, state lives on shared storage, and a replayed batch (after a restart)
rewrites its own ``(month, batch)`` partitions and the same month outputs, so
results never double.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farebox.functions.timecols import month_text
from farebox.sources.warehouse import MONTH_COL, table_exists
from farebox.streaming.sinks import overwrite_partitions

BATCH_COL = "_batch_id"


class MonthlyRecompute:
    """A ``foreachBatch`` sink: append candidates, then rebuild touched months.

    ``outputs`` maps an output table path to a function from the candidates of
    the touched months to that output's rows (each carrying ``pickup_month``).
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: str,
        outputs: dict[str, Callable[[DataFrame], DataFrame]],
    ) -> None:
        self.spark = spark
        self.state_path = state_path
        self.outputs = outputs
        self.schema: StructType | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.schema = StructType(
            list(batch.schema.fields) + [StructField(MONTH_COL, StringType()), StructField(BATCH_COL, LongType())]
        )
        tagged = batch.withColumn(MONTH_COL, month_text("pickup_datetime")).withColumn(
            BATCH_COL, F.lit(batch_id).cast("bigint")
        )
        overwrite_partitions(tagged, self.state_path, MONTH_COL, BATCH_COL)
        # months touched by this batch: bounded by the calendar, not by rows
        touched = [r[0] for r in self.read_state().where(F.col(BATCH_COL) == batch_id).select(MONTH_COL).distinct().collect()]
        if not touched:
            return
        cond = F.col(MONTH_COL).isin([m for m in touched if m is not None])
        if None in touched:
            cond = cond | F.col(MONTH_COL).isNull()
        months = self.read_state().where(cond).drop(BATCH_COL)
        for path, build in self.outputs.items():
            overwrite_partitions(build(months), path, MONTH_COL)

    def read_state(self) -> DataFrame:
        return self.spark.read.schema(self.schema).option("basePath", self.state_path).parquet(self.state_path)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """An output table written by ``MonthlyRecompute``; empty when nothing arrived."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = StructType(list(schema.fields) + [StructField(MONTH_COL, StringType())])
    return spark.read.schema(full).option("basePath", path).parquet(path).select(*schema.fieldNames())
