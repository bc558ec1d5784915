"""Disputes, voids and refunds: what is charged and given back outside revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.codes import REVENUE_PAYMENT_TYPES
from farebox.functions.keys import KEY_DECIMAL
from farebox.operators.audits import file_month

#: What a refund shares with the trip it takes back.
SAME_TRIP = ("pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "vendor_id", "taxi_type")
GROUP = ("taxi_type", "file_month", "payment_type", "payment_type_desc")


def matched_refunds(staged: DataFrame) -> DataFrame:
    """Per report group, the refunds for which some row charges exactly the opposite total for the same trip.

    Refunds and charges of one trip and amount meet in one group, where NULL equals
    NULL.  Both are counted before they are shuffled, so a trip that was submitted
    masses of times is a few rows, and one charge may match several refunds.
    """
    amount = F.abs(F.col("total_amount").cast(KEY_DECIMAL)).alias("amount")
    refund = F.col("total_amount") < 0
    group = [F.when(refund, F.col(c)).alias(f"refund_{c}") for c in GROUP[1:]]
    counted = (
        staged.where("total_amount != 0")
        .withColumn("file_month", file_month())
        .groupBy(*SAME_TRIP, amount, refund.alias("refund"), *group)
        .agg(F.count("*").alias("n"))
    )
    groups = F.collect_list(F.when(F.col("refund"), F.struct(*[F.col(f"refund_{c}").alias(c) for c in GROUP[1:]], "n")))
    pairs = counted.groupBy(*SAME_TRIP, "amount").agg(F.bool_or(~F.col("refund")).alias("charged"), groups.alias("refunds"))
    found = pairs.where("charged").select("taxi_type", F.inline("refunds"))
    return found.groupBy(*GROUP).agg(F.sum("n").alias("matched_refunds"))


def dispute_adjustment_report(staged: DataFrame) -> DataFrame:
    """Trips that aren't revenue, and refunds, by fleet, file month and payment type."""
    paid = F.coalesce(F.col("payment_type").isin(*REVENUE_PAYMENT_TYPES), F.lit(False))
    refund = F.coalesce(F.col("total_amount") < 0, F.lit(False))
    total = lambda wanted: F.coalesce(F.sum(F.when(wanted, F.col("total_amount"))), F.lit(0.0))
    report = (
        staged.where(~paid | refund)
        .withColumn("file_month", file_month())
        .groupBy(*GROUP)
        .agg(
            F.count("*").alias("trips"),
            total(F.col("total_amount") > 0).alias("charged_amount"),
            F.count_if(refund).alias("refunds"),
            total(refund).alias("refunded_amount"),
        )
    )
    found = matched_refunds(staged).select(*[F.col(c).alias(f"of_{c}") for c in GROUP], "matched_refunds")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in GROUP]
    return report.join(found, same, "left").select(
        *GROUP, "trips", "charged_amount", "refunds", "refunded_amount", F.coalesce("matched_refunds", F.lit(0)).alias("matched_refunds")
    )
