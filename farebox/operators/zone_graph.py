"""Stationary trip flow over the zone-to-zone graph (a PageRank).

Edges are aggregated from trips with one partial aggregation.  The graph has
one node per zone id, so it is bounded by the zone dimension (a few hundred
nodes, at most nodes squared edges) however many trips there are.  The power
iteration keeps the transition table in Spark (cached, broadcast after a size
check) and the score vector, one value per zone, small enough to broadcast.
Several iterations are chained per Spark job and the vector is rebuilt from
its values between jobs, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.joins import bounded_broadcast

DAMPING = 0.85
TOLERANCE = 1e-10
STEPS_PER_JOB = 10
MAX_ITERATIONS = 2000


def trip_edges(fct: DataFrame) -> DataFrame:
    """``src, dst, weight``: trips from pickup zone to dropoff zone, NULL ids dropped."""
    return (
        fct.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def _step(cur: DataFrame, ids: DataFrame, trans: DataFrame, n: int, damping: float) -> DataFrame:
    """One power-iteration step over the score vector ``cur`` (``id, s``).

    Zones without outgoing trips match no transition; their scores land in
    the NULL-destination group, whose total is spread over all zones.  The
    previous vector is referenced once, so chained steps grow the plan
    linearly.
    """
    moved = (
        cur.join(trans, cur["id"] == trans["src"], "left")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.when(F.col("dst").isNotNull(), F.col("s") * F.col("p")).otherwise(F.col("s"))).alias("mass"))
    )
    everyone = Window.partitionBy()
    spread = ids.join(moved, "id", "full").select(
        "id",
        F.when(F.col("id").isNotNull(), F.coalesce("mass", F.lit(0.0))).alias("inflow"),
        F.coalesce(F.max(F.when(F.col("id").isNull(), F.col("mass"))).over(everyone), F.lit(0.0)).alias("dm"),
    )
    return spread.where(F.col("id").isNotNull()).select(
        "id",
        (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("inflow") + F.col("dm") / F.lit(float(n)))).alias("s"),
    )


def zone_flow_rank(
    spark: SparkSession, fct: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Scores ``s(v) = (1-d)/N + d * (sum_u s(u) w(u,v)/out(u) + dangling/N)``
    over zones seen in trips; zones without outgoing trips spread their score
    evenly.  Iterates until no score moves by more than ``tolerance``."""
    edges = trip_edges(fct)
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    trans = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")).cache()
    nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    node_rows = nodes.collect()  # one row per zone id
    ids = sorted(r.id for r in node_rows)
    n = len(ids)
    schema = "location_id bigint, score double, flow_rank bigint"
    if n == 0:
        trans.unpersist()
        return spark.createDataFrame([], schema)
    trans_b = bounded_broadcast(trans)
    id_df = F.broadcast(spark.createDataFrame([(i,) for i in ids], "id bigint"))
    scores = {i: 1.0 / n for i in ids}
    for _ in range(0, MAX_ITERATIONS, STEPS_PER_JOB):
        cur = spark.createDataFrame(list(scores.items()), "id bigint, s double")
        prev_job = None
        for _ in range(STEPS_PER_JOB):
            prev_job = cur
            cur = _step(cur, id_df, trans_b, n, damping)
        # the last step's change decides convergence; earlier steps moved more
        both = cur.join(prev_job.withColumnRenamed("s", "s_prev"), "id").collect()
        new = {r.id: r.s for r in both}
        delta = max(abs(r.s - r.s_prev) for r in both)
        scores = new
        if delta <= tolerance:
            break
    else:
        raise RuntimeError(f"scores still moved by {delta} after {MAX_ITERATIONS} iterations; lower the damping or raise the tolerance")
    trans.unpersist()
    ranked = spark.createDataFrame(list(scores.items()), "location_id bigint, score double")
    return ranked.withColumn("flow_rank", F.rank().over(Window.orderBy(F.col("score").desc())).cast("bigint"))
