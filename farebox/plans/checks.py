"""Data-quality jobs over staging and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import quality
from farebox.plans.models import fact_table, staged_fleet, staged_union, zones_dimension
from farebox.session import job
from farebox.sources.tables import FLEETS, GREEN, YELLOW


@job
def quality_report(spark: SparkSession, data_dir: str, layer: str | None = None) -> DataFrame:
    """Run the 35-check suite; one row per check with violations and status."""
    return quality.quality_report(
        spark,
        staged_fleet(spark, data_dir, YELLOW),
        staged_fleet(spark, data_dir, GREEN),
        # The staging checks run before a fact exists.
        None if layer == "staging" else fact_table(spark, data_dir),
        zones_dimension(spark, data_dir),
        layer=layer,
    )


@job
def quality_gate(spark: SparkSession, data_dir: str, layer: str | None = None) -> DataFrame:
    """The report, raising ``QualityGateError`` if an error-severity check fails."""
    return quality.enforce(quality_report(spark, data_dir, layer))


@job
def staging_not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the never-NULL staged columns, per fleet."""
    parts = []
    for fleet in FLEETS:
        staged = staged_fleet(spark, data_dir, fleet)
        agg = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in quality.STAGED_NOT_NULL])
        stack = ", ".join(f"'{c}', `{c}`" for c in quality.STAGED_NOT_NULL)
        parts.append(
            agg.selectExpr(
                f"'{fleet}' as taxi_type",
                f"stack({len(quality.STAGED_NOT_NULL)}, {stack}) as (column_name, violations)",
            )
        )
    return parts[0].unionByName(parts[1])


@job
def fct_trip_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids occurring more than once in the fact (none when it is correct)."""
    return quality.duplicate_ids(fact_table(spark, data_dir))


ACCEPTED_VALUES = (
    ("stg_yellow", "payment_type", tuple(range(7))),
    ("stg_yellow", "taxi_type", ("yellow",)),
    ("stg_yellow", "reconciliation_status", ("reconciled", "underreported_components", "overcounted_components")),
    ("stg_green", "payment_type", tuple(range(7))),
    ("stg_green", "taxi_type", ("green",)),
    ("stg_green", "trip_type", (1, 2)),
    ("fct_trips", "taxi_type", ("yellow", "green")),
    ("fct_trips", "payment_type", (1, 2)),
)


def accepted_values_report(spark: SparkSession, tables: dict[str, DataFrame], spec=ACCEPTED_VALUES) -> DataFrame:
    """Per (target, column): rows outside the accepted values and how many distinct ones.

    Bad values are exploded to ``(column, value)`` rows and counted with a
    partial aggregation, so the shuffle carries only distinct bad values.
    """
    parts = []
    for target, df in tables.items():
        cols = [(c, vals) for t, c, vals in spec if t == target]
        if not cols:
            continue
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("value"),
                    quality.outside(c, vals).alias("bad"),
                )
                for c, vals in cols
            ]
        )
        bad = (
            df.select(F.explode(cells).alias("cell"))
            .where("cell.bad")
            .groupBy(F.col("cell.column_name").alias("column_name"), F.col("cell.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("column_name")
            .agg(F.sum("n").alias("violations"), F.count(F.lit(1)).alias("distinct_bad_values"))
            .withColumn("target", F.lit(target))
        )
        parts.append(bad)
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    expected = spark.createDataFrame([(t, c) for t, c, _ in spec], "target string, column_name string")
    return (
        F.broadcast(expected)
        .join(found, ["target", "column_name"], "left")
        .select(
            "target",
            "column_name",
            F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
            F.coalesce("distinct_bad_values", F.lit(0)).cast("bigint").alias("distinct_bad_values"),
        )
    )


@job
def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged and fact rows whose coded columns fall outside their accepted values."""
    tables = {
        "stg_yellow": staged_fleet(spark, data_dir, YELLOW),
        "stg_green": staged_fleet(spark, data_dir, GREEN),
        "fct_trips": fact_table(spark, data_dir),
    }
    return accepted_values_report(spark, tables)


@job
def zone_relationship_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips whose pickup or dropoff zone id is not in the zone dimension."""
    staged = staged_union(spark, data_dir)
    roles = staged.select(
        "taxi_type",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pu_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("do_location_id").alias("location_id")),
            )
        ).alias("r"),
    ).select("taxi_type", "r.role", "r.location_id")
    zones = zones_dimension(spark, data_dir).select("location_id").distinct()
    from farebox.operators.joins import bounded_broadcast

    return (
        roles.where(F.col("location_id").isNotNull())
        .join(bounded_broadcast(zones), "location_id", "left_anti")
        .groupBy("taxi_type", "role", "location_id")
        .agg(F.count(F.lit(1)).alias("violations"))
    )


@job
def total_reconciles_violations(spark: SparkSession, data_dir: str, exempt=quality.EXEMPT_VENDORS) -> DataFrame:
    """Unreconciled yellow trips from vendors outside the exempt list, per vendor."""
    return (
        staged_fleet(spark, data_dir, YELLOW)
        .where(quality.unreconciled_non_exempt(exempt))
        .groupBy("vendor_id")
        .agg(F.count(F.lit(1)).alias("violations"), F.sum("reporting_gap").alias("gap_sum"))
    )


@job
def positive_revenue_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with non-positive total, distance or duration (none when correct)."""
    return (
        fact_table(spark, data_dir)
        .where(quality.non_positive_revenue())
        .select("trip_id", "total_amount", "trip_distance", "trip_duration_min")
    )


@job
def green_airport_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of green staged trips flagged as airport trips (0 expected)."""
    return staged_fleet(spark, data_dir, GREEN).agg(
        F.count_if(F.coalesce(F.col("is_airport_trip"), F.lit(False))).cast("bigint").alias("violations")
    )
