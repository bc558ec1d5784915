"""Trip keys, surrogate ids and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType, TimestampType

# Columns that identify one trip; repeated submissions share them.
TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "vendor_id",
    "taxi_type",
    "fare_amount",
    "total_amount",
)
# Amounts in the key compare as exact decimals with nine fractional digits.
KEY_AMOUNTS = ("fare_amount", "total_amount")
KEY_DECIMAL = DecimalType(38, 9)

# Stands in for NULL in the surrogate key's text, so NULL and "" differ.
NULL_SENTINEL = "__null__"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _as_text(name: str, dtype) -> Column:
    c = F.col(name)
    if name in KEY_AMOUNTS:
        return c.cast(KEY_DECIMAL).cast("string")
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c.cast("string")


def surrogate_key(df_schema, columns=TRIP_KEY) -> Column:
    """MD5 hex of the key values' text joined by ``-``.

    Amounts are written as ``DECIMAL(38,9)`` text and timestamps with
    microseconds, so the id depends on the key values alone, not on how an
    engine prints floats.
    """
    types = {f.name: f.dataType for f in df_schema.fields}
    parts = [F.coalesce(_as_text(n, types.get(n)), F.lit(NULL_SENTINEL)) for n in columns]
    return F.md5(F.concat_ws("-", *parts))


def hash_sensitive_field(col: str | Column) -> Column:
    """Unsalted SHA-256 hex of the value as text; NULL stays NULL.

    With few distinct inputs (265 zone ids) the digest is trivially reversible,
    so this is pseudonymisation for display, not anonymisation.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(c.cast("string"), 256)
