"""Data-quality checks.

A check counts violating rows; it passes at zero.  All checks on one table run
as a single aggregation pass (``count_if`` per check), with zone membership
resolved through a broadcast of the bounded zone-id set, so the suite costs one
scan per checked table plus one shuffle of ``trip_id`` for uniqueness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.fares import RECONCILED, RECONCILIATION_STATUSES
from farebox.operators.joins import bounded_broadcast

# Vendors whose unreconciled totals are known and tolerated.
EXEMPT_VENDORS = (1, 2, 6, 7)

STAGED_NOT_NULL = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "total_amount",
    "pu_location_id",
    "do_location_id",
    "is_invalid_trip",
)
FACT_NOT_NULL = ("trip_id", "pickup_datetime", "total_amount", "revenue_per_mile", "pu_borough")

REPORT_COLUMNS = "check_name string, layer string, target string, column_name string, severity string, violations bigint, status string"


@dataclass(frozen=True)
class Check:
    name: str
    layer: str
    target: str
    column: str | None
    severity: str
    violation: Column | None  # row-level predicate; None for checks computed apart


def not_null(col: str) -> Column:
    return F.col(col).isNull()


def outside(col: str, values) -> Column:
    """Accepted-values violation: a non-NULL value outside ``values``."""
    return F.col(col).isNotNull() & ~F.col(col).isin(*values)


def missing_zone(col: str, flag: str) -> Column:
    """Relationship violation: a non-NULL id with no zone (``flag`` is the join marker)."""
    return F.col(col).isNotNull() & F.col(flag).isNull()


def unreconciled_non_exempt(exempt=EXEMPT_VENDORS) -> Column:
    """Unreconciled row from a vendor outside ``exempt``; NULL vendor passes."""
    return (F.col("reconciliation_status") != RECONCILED) & F.col("vendor_id").isNotNull() & ~F.col(
        "vendor_id"
    ).isin(*exempt)


def non_positive_revenue() -> Column:
    return (
        (F.col("total_amount") <= 0) | (F.col("trip_distance") <= 0) | (F.col("trip_duration_min") <= 0)
    )


def with_zone_flags(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds ``_pu_zone_ok`` / ``_do_zone_ok`` markers via broadcast left joins."""
    ids = bounded_broadcast(zones.select("location_id").distinct())
    out = staged
    for col, flag in (("pu_location_id", "_pu_zone_ok"), ("do_location_id", "_do_zone_ok")):
        marker = ids.select(F.col("location_id").alias(f"_{flag}_id"), F.lit(True).alias(flag))
        out = out.join(marker, F.col(col) == F.col(f"_{flag}_id"), "left").drop(f"_{flag}_id")
    return out


def staging_checks(fleet: str) -> list[Check]:
    target = f"stg_{fleet}"
    checks = [Check(f"not_null_{c}", "staging", target, c, "error", not_null(c)) for c in STAGED_NOT_NULL]
    checks += [
        Check("relationships_pu_location_id", "staging", target, "pu_location_id", "error",
              missing_zone("pu_location_id", "_pu_zone_ok")),
        Check("relationships_do_location_id", "staging", target, "do_location_id", "error",
              missing_zone("do_location_id", "_do_zone_ok")),
        Check("accepted_values_payment_type", "staging", target, "payment_type", "error",
              outside("payment_type", range(0, 7))),
        Check("accepted_values_taxi_type", "staging", target, "taxi_type", "error",
              outside("taxi_type", [fleet])),
    ]
    if fleet == "yellow":
        checks.append(Check("accepted_values_reconciliation_status", "staging", target,
                            "reconciliation_status", "error",
                            outside("reconciliation_status", RECONCILIATION_STATUSES)))
    else:
        checks.append(Check("accepted_values_trip_type", "staging", target, "trip_type", "warn",
                            outside("trip_type", (1, 2))))
    return checks


def fact_checks() -> list[Check]:
    checks = [Check(f"not_null_{c}", "fact", "fct_trips", c, "error", not_null(c)) for c in FACT_NOT_NULL]
    checks += [
        Check("unique_trip_id", "fact", "fct_trips", "trip_id", "error", None),
        Check("accepted_values_taxi_type", "fact", "fct_trips", "taxi_type", "error",
              outside("taxi_type", ("yellow", "green"))),
        Check("accepted_values_payment_type", "fact", "fct_trips", "payment_type", "error",
              outside("payment_type", (1, 2))),
    ]
    return checks


def business_checks() -> list[Check]:
    return [
        Check("total_reconciles", "business", "stg_yellow", "reconciliation_status", "error",
              unreconciled_non_exempt()),
        Check("positive_revenue", "business", "fct_trips", None, "error", non_positive_revenue()),
        Check("green_no_airport", "business", "stg_green", "is_airport_trip", "error",
              F.coalesce(F.col("is_airport_trip"), F.lit(False))),
    ]


def with_failed_checks(staged: DataFrame, fleet: str, zones: DataFrame) -> DataFrame:
    """Staged rows of one fleet with ``failed_checks``: all error-severity checks that a row violates."""
    checks = [c for c in staging_checks(fleet) + business_checks() if c.target == f"stg_{fleet}" and c.severity == "error"]
    failed = F.array_compact(F.array(*[F.when(c.violation, F.lit(c.name)) for c in checks]))
    return with_zone_flags(staged, zones).select(*staged.columns, failed.alias("failed_checks"))


def _count_pass(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One aggregation over ``df`` with a violation count per check, unpivoted."""
    measured = [c for c in checks if c.violation is not None]
    agg = df.agg(*[F.count_if(c.violation).alias(f"c{i}") for i, c in enumerate(measured)])
    stack = ", ".join(
        f"'{c.name}', '{c.target}', c{i}" for i, c in enumerate(measured)
    )
    return agg.selectExpr(f"stack({len(measured)}, {stack}) as (check_name, target, violations)")


def duplicate_ids(df: DataFrame, col: str = "trip_id") -> DataFrame:
    """Non-NULL values of ``col`` seen more than once, with their count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def quality_report(
    spark: SparkSession,
    stg_yellow: DataFrame | None,
    stg_green: DataFrame | None,
    fact: DataFrame | None,
    zones: DataFrame,
    layer: str | None = None,
) -> DataFrame:
    """The 35-check suite as one row per check.

    ``layer`` limits the report to ``staging``, ``fact`` or ``business``.  Checks on
    a table that isn't given are left out.
    """
    y_checks = staging_checks("yellow")
    g_checks = staging_checks("green")
    f_checks = fact_checks()
    b_checks = business_checks()
    all_checks = y_checks + g_checks + f_checks + b_checks
    sources = {"stg_yellow": stg_yellow, "stg_green": stg_green, "fct_trips": fact}
    all_checks = [c for c in all_checks if layer in (None, c.layer) and sources[c.target] is not None]
    by_target: dict[str, list[Check]] = {}
    for c in all_checks:
        by_target.setdefault(c.target, []).append(c)

    parts = []
    for target, checks in by_target.items():
        df = sources[target]
        if any(c.name.startswith("relationships_") for c in checks):
            df = with_zone_flags(df, zones)
        if any(c.violation is not None for c in checks):
            parts.append(_count_pass(df, checks))
        if any(c.name == "unique_trip_id" for c in checks):
            parts.append(
                duplicate_ids(df).agg(F.count(F.lit(1)).alias("violations")).select(
                    F.lit("unique_trip_id").alias("check_name"),
                    F.lit("fct_trips").alias("target"),
                    "violations",
                )
            )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)

    meta = spark.createDataFrame(
        [(c.name, c.layer, c.target, c.column, c.severity) for c in all_checks],
        "check_name string, layer string, target string, column_name string, severity string",
    )
    return (
        F.broadcast(meta)
        .join(counts, ["check_name", "target"], "left")
        .select(
            "check_name",
            "layer",
            "target",
            "column_name",
            "severity",
            F.col("violations").cast("bigint").alias("violations"),
            F.when(F.col("violations") == 0, F.lit("pass"))
            .when(F.col("severity") == "warn", F.lit("warn"))
            .otherwise(F.lit("fail"))
            .alias("status"),
        )
    )


class QualityGateError(RuntimeError):
    """Raised when an error-severity check fails."""


def failed_checks(report: DataFrame) -> list:
    """The error-severity checks with violations."""
    return report.where((F.col("severity") == "error") & (F.col("violations") > 0)).select(
        "check_name", "target", "violations"
    ).collect()


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateError`` if any error-severity check failed; else return the report."""
    failed = failed_checks(report)
    if failed:
        detail = ", ".join(f"{r.target}.{r.check_name}={r.violations}" for r in failed)
        raise QualityGateError(f"{len(failed)} error-severity checks failed: {detail}")
    return report
