"""Shift earnings against a recursion over single trips."""

from __future__ import annotations

import datetime as dt
import functools
import math
import random

import pytest

from farebox.operators.shifts import NEEDED, shift_revenue
from farebox.plans.models import fact_table

FACT = "pickup_datetime timestamp_ntz, pu_location_id bigint, do_location_id bigint, trip_duration_min bigint, total_amount double"


def expected(trips, hours: int = 8) -> dict:
    choices: dict[tuple, list] = {}
    for at, zone, to, minutes, total in trips:
        if None not in (at, zone, to, minutes, total):
            choices.setdefault((zone, at.hour), []).append((to, math.ceil(minutes / 15), total))

    @functools.cache
    def worth(start: int, step: int, zone: int) -> float:
        if step >= hours * 4:
            return 0.0
        here = choices.get((zone, (start + step // 4) % 24))
        if not here:
            return worth(start, step + 1, zone)
        return sum(total + worth(start, step + steps, to) for to, steps, total in here) / len(here)

    return {(zone, hour): (len(found), pytest.approx(worth(hour, 0, zone))) for (zone, hour), found in choices.items()}


def result(fact, **kind) -> dict:
    return {(r.pu_location_id, r.start_hour): (r.trips, r.expected_revenue) for r in shift_revenue(fact, **kind).collect()}


@pytest.mark.parametrize("hours", [1, 8, 30])
def test_equals_recursion(spark, hours):
    # trips made up for the test, with missing values and trips longer than a shift
    rng = random.Random(hours)
    some = lambda value: None if rng.random() < 0.03 else value
    trips = [
        (
            some(dt.datetime(2025, 1, rng.randint(1, 9), rng.choice([0, 1, 7, 8, 9, 22, 23]), 5)),
            some(rng.randint(1, 6)),
            some(rng.randint(1, 8)),
            some(rng.choice([1, 15, 16, 40, 200, 3000])),
            some(float(rng.randint(3, 90))),
        )
        for _ in range(300)
    ]
    assert result(spark.createDataFrame(trips, FACT), hours=hours) == expected(trips, hours)


def test_one_zone_by_hand(spark):
    # Half the trips take half an hour and earn 10, half take three hours and earn 40; none start after 9.
    rows = [(dt.datetime(2025, 1, 1, 8), 1, 1, 30, 10.0), (dt.datetime(2025, 1, 1, 8), 1, 2, 180, 40.0)]
    assert result(spark.createDataFrame(rows, FACT)) == {(1, 8): (2, 25 + (25 + 0) / 2)}


def test_nothing_without_trips(spark):
    assert result(spark.createDataFrame([], FACT)) == {}


def test_equals_recursion_over_the_fact(spark, sf001):
    fact = fact_table(spark, sf001)
    assert result(fact) == expected([tuple(r) for r in fact.select(*NEEDED).collect()])
