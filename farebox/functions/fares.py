"""Fare reconciliation expressions.

The itemised total is a left fold of the fare components with NULL read as 0,
always added in the same order so that double rounding is reproducible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Itemised fare components, in the order they are added up.
COMPONENTS_BEFORE_AIRPORT = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)
COMPONENTS_AFTER_AIRPORT = ("cbd_congestion_fee",)

DEFAULT_TOLERANCE = 0.01

RECONCILED = "reconciled"
UNDERREPORTED = "underreported_components"
OVERCOUNTED = "overcounted_components"
RECONCILIATION_STATUSES = (RECONCILED, UNDERREPORTED, OVERCOUNTED)


def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def fare_components(airport_fee: str | None = "airport_fee") -> Column:
    """Sum of the itemised components, NULL counted as 0.

    ``airport_fee`` names the airport fee column; ``None`` leaves it out (green
    trips carry no airport fee).
    """
    names = list(COMPONENTS_BEFORE_AIRPORT)
    if airport_fee is not None:
        names.append(airport_fee)
    names.extend(COMPONENTS_AFTER_AIRPORT)
    return reduce(lambda acc, c: acc + c, [_zero_if_null(n) for n in names])


def reporting_gap(
    total: str = "total_amount",
    itemised: Column | None = None,
    mode: str = "documented",
) -> Column:
    """Charged total minus the itemised total.

    ``documented`` (default): ``total - itemised``.
    ``as_coded``: ``total - fare + extra + ... + cbd fee`` -- the expression the
    original model evaluated because its sum was spliced in without
    parentheses; it also leaves out the airport fee.  Kept for audits.
    """
    if mode == "documented":
        if itemised is None:
            itemised = fare_components()
        return F.col(total) - itemised
    if mode == "as_coded":
        names = list(COMPONENTS_BEFORE_AIRPORT) + list(COMPONENTS_AFTER_AIRPORT)
        expr = F.col(total) - _zero_if_null(names[0])
        for n in names[1:]:
            expr = expr + _zero_if_null(n)
        return expr
    raise ValueError(f"unknown reporting gap mode: {mode!r}")


def reconciliation_status(
    total: str = "total_amount",
    itemised: Column | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
) -> Column:
    """``reconciled`` within ``tolerance``; else under- or over-counted.

    A NULL total fails both comparisons and lands in ``overcounted_components``.
    """
    if itemised is None:
        itemised = fare_components()
    t = F.col(total)
    return (
        F.when(F.abs(t - itemised) <= F.lit(tolerance), F.lit(RECONCILED))
        .when(t > itemised, F.lit(UNDERREPORTED))
        .otherwise(F.lit(OVERCOUNTED))
    )
