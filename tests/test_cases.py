"""Hand-computed cases for staging, the fact and the marts, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.fares import reporting_gap
from farebox.operators import dimensions, facts, marts, quality, staging
from farebox.schemas import struct
from farebox.session import prepare_session

YELLOW_RAW = [
    ("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
    ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("Airport_fee", "double"),
    ("cbd_congestion_fee", "double"), ("_source_file", "string"),
]
BASE = {
    "VendorID": 1, "tpep_pickup_datetime": dt.datetime(2025, 1, 6, 8, 0), "tpep_dropoff_datetime": dt.datetime(2025, 1, 6, 8, 15),
    "passenger_count": 2, "trip_distance": 3.0, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 10,
    "DOLocationID": 20, "payment_type": 1, "fare_amount": 10.0, "extra": 1.0, "mta_tax": 0.5, "tip_amount": 2.0,
    "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 19.5, "congestion_surcharge": 2.5,
    "Airport_fee": 1.75, "cbd_congestion_fee": 0.75, "_source_file": "yellow_tripdata_2025-01.parquet",
}


@pytest.fixture(scope="module")
def zones(spark):
    # made-up zone lookup: ids 1-265, borough by id
    rows = [(i, ["Harborview", "Eastmoor"][i % 2], f"Zone {i}", "Boro Zone") for i in range(1, 266)]
    return dimensions.dim_zones(spark.createDataFrame(rows, "LocationID bigint, Borough string, Zone string, service_zone string"))


def yellow(spark, *changes):
    prepare_session(spark)
    rows = [tuple({**BASE, **c}[n] for n, _ in YELLOW_RAW) for c in (changes or ({},))]
    return staging.stage_yellow(spark.createDataFrame(rows, struct(YELLOW_RAW)))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_base_row(spark, zones):
    s = one(yellow(spark))
    assert s.calculated_total == 19.5 and s.reporting_gap == 0.0
    assert s.reconciliation_status == "reconciled" and s.is_invalid_trip is False and s.is_airport_trip is True
    assert s.trip_duration_min == 15 and s.payment_type_desc == "Credit Card" and s.rate_code_desc == "Standard"
    f = one(facts.fact_trips(yellow(spark), zones))
    assert f.time_slot == "morning_rush" and f.day_of_week_name == "Monday" and f.is_weekend is False
    assert f.revenue_per_mile == 6.5 and f.revenue_per_min == 1.3 and f.tip_rate == 0.2 and f.revenue_per_passenger == 9.75
    d = one(dimensions.dim_time(yellow(spark)))
    assert d.day_of_week_num == 2 and d.hour_timestamp == dt.datetime(2025, 1, 6, 8)


def test_gap_as_originally_coded(spark):
    row = one(yellow(spark).select(reporting_gap(mode="as_coded").alias("g")))
    assert row.g == pytest.approx(17.25)


@pytest.mark.parametrize("total,status", [(21.5, "underreported_components"), (17.0, "overcounted_components"),
                                          (None, "overcounted_components")])
def test_reconciliation_status(spark, total, status):
    s = one(yellow(spark, {"total_amount": total}))
    assert s.reconciliation_status == status and s.is_invalid_trip is False


@pytest.mark.parametrize("fare,total,status", [(10.0, 10.01, "reconciled"), (20.0, 20.01, "underreported_components")])
def test_tolerance_on_doubles(spark, fare, total, status):
    zero = {k: 0.0 for k in ("extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                             "congestion_surcharge", "Airport_fee", "cbd_congestion_fee")}
    assert one(yellow(spark, {**zero, "fare_amount": fare, "total_amount": total})).reconciliation_status == status


def test_sub_minute_trip_is_invalid(spark):
    s = one(yellow(spark, {"tpep_pickup_datetime": dt.datetime(2025, 1, 6, 8, 0, 50),
                           "tpep_dropoff_datetime": dt.datetime(2025, 1, 6, 8, 1, 10)}))
    assert s.trip_duration_min == 0 and s.is_invalid_trip is True


@pytest.mark.parametrize("col", ["fare_amount", "trip_distance", "total_amount", "passenger_count"])
def test_zero_measures_are_invalid_and_leave_the_fact(spark, zones, col):
    change = {col: 0 if col == "passenger_count" else 0.0}
    assert one(yellow(spark, change)).is_invalid_trip is True
    assert facts.fact_trips(yellow(spark, change), zones).count() == 0


def test_null_passengers_stay_valid(spark, zones):
    f = one(facts.fact_trips(yellow(spark, {"passenger_count": None}), zones))
    assert f.revenue_per_passenger is None


def test_null_airport_fee_gives_null_flag(spark, zones):
    assert one(yellow(spark, {"Airport_fee": None})).is_airport_trip is None
    m = one(marts.mart_revenue(facts.fact_trips(yellow(spark, {"Airport_fee": None}), zones)))
    assert m.avg_airport_fare is None and m.avg_standard_fare is None and m.airport_revenue == 0.0


@pytest.mark.parametrize("code,label", [(0, "Flex Fare"), (3, "No Charge"), (4, "Dispute"), (5, "Unknown"),
                                        (6, "Voided"), (9, "Other"), (None, "Other")])
def test_non_revenue_payments(spark, zones, code, label):
    assert one(yellow(spark, {"payment_type": code})).payment_type_desc == label
    assert facts.fact_trips(yellow(spark, {"payment_type": code}), zones).count() == 0


@pytest.mark.parametrize("code", [99, None])
def test_unknown_rate_codes(spark, code):
    assert one(yellow(spark, {"RatecodeID": code})).rate_code_desc == "Unknown"


@pytest.mark.parametrize("hour,slot", [(5, "overnight"), (6, "off_peak"), (7, "morning_rush"), (9, "morning_rush"),
                                       (10, "off_peak"), (16, "off_peak"), (17, "evening_rush"), (19, "evening_rush"),
                                       (20, "off_peak")])
def test_time_slots(spark, zones, hour, slot):
    start = dt.datetime(2025, 1, 6, hour, 5)
    f = one(facts.fact_trips(yellow(spark, {"tpep_pickup_datetime": start,
                                            "tpep_dropoff_datetime": start + dt.timedelta(minutes=15)}), zones))
    assert f.time_slot == slot


def test_hour_bucket_has_no_zone_shift(spark):
    start = dt.datetime(2024, 3, 10, 2, 30)  # a wall-clock time that some zones skip
    d = one(dimensions.dim_time(yellow(spark, {"tpep_pickup_datetime": start,
                                               "tpep_dropoff_datetime": start + dt.timedelta(minutes=10)})))
    assert d.hour_timestamp == dt.datetime(2024, 3, 10, 2) and d.is_weekend is True


def test_duplicates_keep_one_survivor_under_any_partitioning(spark, zones):
    staged = yellow(spark, {}, {}, {"passenger_count": 3}, {"passenger_count": 1, "_source_file": "yellow_tripdata_2025-02.parquet"})
    survivors = set()
    for n in (1, 3, 7):
        f = one(facts.fact_trips(staged.repartition(n), zones))
        survivors.add((f._source_file, f.passenger_count))
    assert survivors == {("yellow_tripdata_2025-01.parquet", 2)}


def test_amounts_in_the_key_differ_from_a_billionth_on(spark, zones):
    amounts = (0.3, 0.1 + 0.2, 0.300000001, 5000000.3, 5000000.300000001)
    staged = yellow(spark, *[{"fare_amount": x} for x in amounts])
    assert facts.fact_trips(staged, zones).count() == 4


def test_same_key_in_other_fleet_is_another_trip(spark, zones):
    y = yellow(spark)
    g = y.withColumn("taxi_type", F.lit("green"))
    ids = facts.fact_trips(y.unionByName(g), zones).select("trip_id").collect()
    assert len({r.trip_id for r in ids}) == 2


def test_orphan_zone_is_kept_with_null_borough(spark, zones):
    f = one(facts.fact_trips(yellow(spark, {"PULocationID": 999}), zones))
    assert f.pu_borough is None and f.pu_zone is None


def test_demand_rank_ties_share_and_leave_gaps(spark, zones):
    rows = []
    for day, n in ((6, 5), (7, 5), (8, 3)):  # Monday, Tuesday, Wednesday
        for i in range(n):
            start = dt.datetime(2025, 1, day, 8, i)
            rows.append({"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=15)})
    ranks = sorted(r.demand_rank for r in marts.mart_demand_patterns(facts.fact_trips(yellow(spark, *rows), zones)).collect())
    assert ranks == [1, 1, 3]


def test_trip_type_accepted_values_is_a_warning(spark, zones):
    green = staging.stage_green(yellow(spark).select(
        F.col("vendor_id").alias("VendorID"), F.col("pickup_datetime").alias("lpep_pickup_datetime"),
        F.col("dropoff_datetime").alias("lpep_dropoff_datetime"), F.lit(3).cast("bigint").alias("trip_type"),
        *[F.col(c) for c in ("passenger_count", "trip_distance", "payment_type", "fare_amount", "total_amount", "_source_file")]))
    assert one(green).trip_type_desc == "Unknown"
    checks = {c.name: c for c in quality.staging_checks("green")}
    assert checks["accepted_values_trip_type"].severity == "warn"
    assert one(green.agg(F.count_if(checks["accepted_values_trip_type"].violation).alias("n"))).n == 1


def test_hot_key_and_hot_zone_keep_whole_results(spark, zones):
    # made-up skew: one trip repeated 3,000 times across many partitions, 1,000 other trips in one zone
    copies = [{"passenger_count": 1 + i % 3} for i in range(3000)]
    others = []
    for i in range(1000):
        start = dt.datetime(2025, 1, 7, 9, 0) + dt.timedelta(seconds=i)
        others.append({"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=12),
                       "PULocationID": 170})
    staged = yellow(spark, *copies, *others).repartition(16)
    fact = facts.fact_trips(staged, zones)
    assert fact.count() == 1001
    hot = one(fact.where(F.col("pickup_datetime") == BASE["tpep_pickup_datetime"]))
    assert hot.passenger_count == 1
    zone = one(marts.mart_zone_demand(fact).where(F.col("pu_zone") == "Zone 170"))
    assert zone.total_trips == 1000
