"""The monthly run: quarantine, a passing and a failing fact, reruns and stops."""

from __future__ import annotations

import pytest
from farebox.operators.facts import fact_trips
from farebox.operators.staging import stage_trips
from farebox.sources.releases import Release, published_tables

LOOKUP = "LocationID bigint, Borough string, Zone string, service_zone string"


def test_a_release_is_refused_if_another_came_first(spark, tmp_path):
    root = str(tmp_path)
    first, second = Release(spark, root), Release(spark, root, "later inputs")
    first.write("numbers", spark.range(1))
    second.write("numbers", spark.range(2))
    second.publish()
    with pytest.raises(RuntimeError):
        first.publish()
    assert published_tables(spark, root) == {"numbers": "later inputs"}


def raw_green(spark):
    return spark.createDataFrame([(10, 20), (10, 20), (20, 10)], "PULocationID bigint, DOLocationID bigint").selectExpr(
        "*", "timestamp_ntz'2025-01-01 08:00:00' as lpep_pickup_datetime", "timestamp_ntz'2025-01-01 08:30:00' as lpep_dropoff_datetime"
    )
