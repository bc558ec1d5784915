"""Decoders for the coded trip columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes and their labels; any other code, NULL included, is "Other".
PAYMENT_TYPES = {
    0: "Flex Fare",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}
PAYMENT_OTHER = "Other"

# Rate code ids and their labels; anything else is "Unknown".
RATE_CODES = {
    1: "Standard",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated",
    6: "Group Ride",
}
RATE_UNKNOWN = "Unknown"

# Green trip types; anything else, NULL included, is "Unknown".
TRIP_TYPES = {1: "Street-hail", 2: "Dispatch"}
TRIP_TYPE_UNKNOWN = "Unknown"

# Payment types that earn revenue (card and cash).
REVENUE_PAYMENT_TYPES = (1, 2)


def _decode(col: Column, mapping: dict[int, str], default: str) -> Column:
    expr = None
    for code, label in mapping.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def decode_payment_type(col: str | Column = "payment_type") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return _decode(c, PAYMENT_TYPES, PAYMENT_OTHER)


def decode_rate_code(col: str | Column = "rate_code_id") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return _decode(c, RATE_CODES, RATE_UNKNOWN)


def decode_trip_type(col: str | Column = "trip_type") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return _decode(c, TRIP_TYPES, TRIP_TYPE_UNKNOWN)
