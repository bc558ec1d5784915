"""Schema helpers: (name, type-name) lists to ``StructType`` without a session."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
    "array<bigint>": ArrayType(LongType()),
    "array<string>": ArrayType(StringType()),
}


def struct(columns) -> StructType:
    """``StructType`` from ``(name, type_name)`` pairs."""
    return StructType([StructField(n, TYPES[t]) for n, t in columns])


def ddl(columns) -> str:
    """DDL text such as ``a bigint, b string`` from ``(name, type_name)`` pairs."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)
