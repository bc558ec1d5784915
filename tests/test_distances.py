"""Gaps between zones, against hand-made shapes and points taken all over them."""

from __future__ import annotations

import numpy as np
import pytest

from farebox.operators.distances import impossible_distance_report, polygon_gap

SQUARE = np.array([(0, 0), (2, 0), (2, 2), (0, 2)], float)
HORSESHOE = np.array([(-3, -3), (5, -3), (5, 5), (4, 5), (4, -2), (-2, -2), (-2, 5), (-3, 5)], float)


@pytest.mark.parametrize(
    "other, gap",
    [
        (SQUARE, 0),
        (SQUARE + [3, 0], 1),
        (SQUARE + [3, 3], 2**0.5),
        (SQUARE + [2, 0], 0),
        (SQUARE + [1, 1], 0),
        (SQUARE / 4 + 0.5, 0),
        (SQUARE * [3, 0.1] + [-2, 1], 0),
        (HORSESHOE, 2),
        (SQUARE[::-1] + [0, 5], 3),
    ],
)
def test_shapes_by_hand(other, gap):
    assert polygon_gap(SQUARE, other) == pytest.approx(gap) == polygon_gap(other, SQUARE)


def test_random_shapes_against_points_on_their_borders():
    rng = np.random.default_rng(2)
    for _ in range(200):
        angles = np.sort(rng.uniform(0, 2 * np.pi, (2, 8)))
        shapes = np.stack([np.cos(angles), np.sin(angles)], axis=2) * rng.uniform(0.3, 2, (2, 8, 1)) + rng.uniform(-3, 3, (2, 1, 2))
        steps = np.linspace(0, 1, 60)[:, None, None]
        a, b = ((x + steps * (np.roll(x, -1, axis=0) - x)).reshape(-1, 2) for x in shapes)
        near = np.sqrt(((a[:, None] - b[None]) ** 2).sum(2)).min()
        gap = polygon_gap(*shapes)
        assert gap <= near + 1e-9 and (gap == 0 or near - gap < 0.05)


def test_report_by_hand(spark):
    outlines = [(1, [0.0, 2.0, 2.0, 0.0], [0.0, 0.0, 2.0, 2.0]), (2, [5.0, 7.0, 7.0, 5.0], [0.0, 0.0, 2.0, 2.0]), (3, [1.0, None], [1.0, 1.0])]
    trips = [(1, 2, 2.0, 10.0), (1, 2, 3.0, 6.0), (2, 1, None, None), (1, 1, 0.1, 50.0), (1, 3, 0.1, 4.0), (None, 2, 0.1, None)]
    fact = spark.createDataFrame([(*t, "B", None) for t in trips],
                                 "pu_location_id bigint, do_location_id bigint, trip_distance double, revenue_per_mile double, pu_borough string, time_slot string")
    table = spark.createDataFrame(outlines, "LocationID bigint, corner_x array<double>, corner_y array<double>")
    (row,) = impossible_distance_report(fact, table).collect()
    assert tuple(row) == ("B", None, 6, 3, 1, 17.5, 20.0)
