"""Refunds matched to charges: exact opposites, missing values and a trip repeated masses of times."""

from __future__ import annotations

from farebox.operators.adjustments import dispute_adjustment_report
from farebox.operators.staging import stage_yellow
from farebox.schemas import struct
from tests.test_cases import BASE, YELLOW_RAW


def report(spark, *changes) -> dict:
    # trips made up for the test
    rows = [tuple({**BASE, **c}[n] for n, _ in YELLOW_RAW) for c in changes]
    found = dispute_adjustment_report(stage_yellow(spark.createDataFrame(rows, struct(YELLOW_RAW)))).collect()
    return {r.payment_type: (r.trips, r.charged_amount, r.refunds, r.refunded_amount, r.matched_refunds) for r in found}


def test_matches_by_trip_and_exact_amount(spark):
    paid, refund = {"total_amount": 10.1}, {"payment_type": 4, "total_amount": -10.1}
    assert report(spark, paid, refund, refund) == {4: (2, 0.0, 2, -20.2, 2)}
    assert report(spark, paid, {**refund, "total_amount": -10.11}) == {4: (1, 0.0, 1, -10.11, 0)}
    assert report(spark, paid, {**refund, "VendorID": 2}) == {4: (1, 0.0, 1, -10.1, 0)}
    assert report(spark, refund) == {4: (1, 0.0, 1, -10.1, 0)}


def test_missing_values_match_each_other(spark):
    unknown = {"VendorID": None, "PULocationID": None, "tpep_dropoff_datetime": None}
    rows = [{**unknown, "total_amount": 5.0}, {**unknown, "payment_type": None, "total_amount": -5.0}, {"payment_type": None, "total_amount": None}]
    assert report(spark, *rows) == {None: (2, 0.0, 1, -5.0, 1)}


def test_a_trip_submitted_masses_of_times(spark):
    many = [{"total_amount": 7.0}] * 3000 + [{"payment_type": 6, "total_amount": -7.0}] * 2000 + [{"total_amount": -7.0}]
    assert report(spark, *many) == {6: (2000, 0.0, 2000, -14000.0, 2000), 1: (1, 0.0, 1, -7.0, 1)}
