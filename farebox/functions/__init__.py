"""Column builders shared by staging, the fact and the marts.

Each function returns a ``pyspark.sql.Column`` built from built-in
expressions, so everything stays inside whole-stage code generation.
"""

from farebox.functions.codes import (
    decode_payment_type,
    decode_rate_code,
    decode_trip_type,
)
from farebox.functions.fares import (
    fare_components,
    reconciliation_status,
    reporting_gap,
)
from farebox.functions.keys import hash_sensitive_field, surrogate_key
from farebox.functions.ratios import revenue_per
from farebox.functions.timecols import (
    classify_time_of_day,
    hour_bucket,
    month_text,
    trip_duration_min,
)

__all__ = [
    "classify_time_of_day",
    "decode_payment_type",
    "decode_rate_code",
    "decode_trip_type",
    "fare_components",
    "hash_sensitive_field",
    "hour_bucket",
    "month_text",
    "reconciliation_status",
    "reporting_gap",
    "revenue_per",
    "surrogate_key",
    "trip_duration_min",
]
