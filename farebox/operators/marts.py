"""The five marts over the fact.

Each is one ``groupBy().agg`` with partial (map-side) aggregation, so the
shuffle carries one partial row per task and group, however skewed the pickup
zones are.  Global windows run only over the aggregated rows, whose count is
bounded by the key domains (at most a few hundred rows), never over trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.ratios import revenue_per

ZONE_DEMAND_KEYS = ("pu_zone", "pu_borough", "time_slot", "day_of_week_name", "is_weekend", "taxi_type")
REVENUE_KEYS = ("pu_borough", "rate_code_desc", "year", "month", "taxi_type")
DRIVER_KEYS = ("pu_zone", "pu_borough", "hour_of_day", "time_slot", "is_weekend", "taxi_type")
DEMAND_KEYS = ("day_of_week_name", "hour_of_day", "time_slot", "is_weekend", "taxi_type")
CUSTOMER_KEYS = ("payment_type", "payment_type_desc", "vendor_id", "taxi_type")


def total_trips() -> Column:
    return F.count(F.lit(1)).alias("total_trips")


def gross_revenue() -> Column:
    return F.sum("total_amount").alias("gross_revenue")


def conditional_sum(cond: Column, value: str) -> Column:
    """Sum of ``value`` where ``cond`` holds; 0 when no row matches."""
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0.0)))


def conditional_mean(cond: Column, value: str) -> Column:
    """Mean of ``value`` where ``cond`` is TRUE; NULL when no row matches."""
    return F.avg(F.when(cond, F.col(value)))


def flag_share(flag: str) -> Column:
    """TRUE rows over all rows; NULL flags count in the denominator."""
    return F.count_if(F.col(flag)).cast("double") / F.count(F.lit(1)).cast("double")


def trips_per_hour(keys) -> Column:
    """Row count over the number of distinct ``hour_of_day`` values.

    When the hour is a group key the distinct count is 1 (0 for the NULL
    group), which avoids a distinct-aggregation rewrite of the whole plan.
    """
    n = F.count(F.lit(1))
    if "hour_of_day" in keys:
        distinct_hours = F.when(F.col("hour_of_day").isNotNull(), F.lit(1)).otherwise(F.lit(0))
        return revenue_per(n, F.max(distinct_hours))
    return revenue_per(n, F.count_distinct("hour_of_day"))


def mart_zone_demand(fct: DataFrame) -> DataFrame:
    """Trips, revenue and mean revenue per mile by pickup zone name, slot, weekday, fleet.

    Zones that share a name merge into one group.
    """
    return fct.groupBy(*ZONE_DEMAND_KEYS).agg(
        total_trips(),
        gross_revenue(),
        F.avg("revenue_per_mile").alias("avg_revenue_per_mile"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration_min").alias("avg_trip_duration_min"),
    )


def mart_revenue(fct: DataFrame) -> DataFrame:
    """Revenue by pickup borough, rate type, pickup year and month, fleet.

    ``avg_fare`` is the mean charged total.  Airport measures use the airport
    flag; a NULL flag joins neither the airport nor the standard mean.
    """
    airport = F.col("is_airport_trip")
    return (
        fct.withColumn("year", F.year("pickup_datetime").cast("bigint"))
        .withColumn("month", F.month("pickup_datetime").cast("bigint"))
        .groupBy(*REVENUE_KEYS)
        .agg(
            total_trips(),
            gross_revenue(),
            F.avg("total_amount").alias("avg_fare"),
            conditional_sum(airport, "total_amount").alias("airport_revenue"),
            conditional_mean(airport, "total_amount").alias("avg_airport_fare"),
            conditional_mean(~airport, "total_amount").alias("avg_standard_fare"),
            F.avg("revenue_per_mile").alias("avg_revenue_per_mile"),
            flag_share("is_airport_trip").alias("airport_trip_share"),
        )
    )


def mart_driver_performance(fct: DataFrame) -> DataFrame:
    """Driver earnings by pickup zone, hour, slot, weekend flag and fleet."""
    return fct.groupBy(*DRIVER_KEYS).agg(
        total_trips(),
        F.avg("trip_duration_min").alias("avg_trip_duration_min"),
        F.avg("revenue_per_mile").alias("avg_revenue_per_mile"),
        F.avg("revenue_per_min").alias("avg_revenue_per_min"),
        gross_revenue(),
        trips_per_hour(DRIVER_KEYS).alias("trips_per_hour"),
    )


def demand_rank(agg: DataFrame, measure: str = "total_trips") -> Column:
    """Rank by ``measure`` descending over the whole (aggregated) relation."""
    return F.rank().over(Window.orderBy(F.col(measure).desc())).cast("bigint")


def mart_demand_patterns(fct: DataFrame) -> DataFrame:
    """Demand by weekday, hour, slot, weekend flag and fleet, ranked across fleets."""
    agg = fct.groupBy(*DEMAND_KEYS).agg(
        total_trips(),
        gross_revenue(),
        F.avg("trip_duration_min").alias("avg_trip_duration_min"),
        F.avg("revenue_per_mile").alias("avg_revenue_per_mile"),
        F.min(F.dayofweek("pickup_datetime")).cast("bigint").alias("day_of_week_num"),
    )
    return agg.withColumn("demand_rank", demand_rank(agg))


def share_of_total(measure: str = "total_trips") -> Column:
    """A group's ``measure`` over its sum across the whole (aggregated) relation."""
    return revenue_per(F.col(measure), F.sum(measure).over(Window.partitionBy()))


def mart_customer_behavior(fct: DataFrame) -> DataFrame:
    """Card tips, revenue per passenger and payment share by payment type, vendor, fleet."""
    card = F.col("payment_type") == 1
    agg = fct.groupBy(*CUSTOMER_KEYS).agg(
        total_trips(),
        conditional_mean(card, "tip_rate").alias("avg_tip_rate"),
        conditional_mean(card, "tip_amount").alias("avg_tip_amount"),
        F.avg("revenue_per_passenger").alias("avg_revenue_per_passenger"),
        gross_revenue(),
    )
    return agg.select(
        *CUSTOMER_KEYS,
        "total_trips",
        "avg_tip_rate",
        "avg_tip_amount",
        "avg_revenue_per_passenger",
        share_of_total("total_trips").alias("payment_type_share"),
        "gross_revenue",
    )


MARTS = {
    "mart_zone_demand": mart_zone_demand,
    "mart_revenue": mart_revenue,
    "mart_driver_performance": mart_driver_performance,
    "mart_demand_patterns": mart_demand_patterns,
    "mart_customer_behavior": mart_customer_behavior,
}
