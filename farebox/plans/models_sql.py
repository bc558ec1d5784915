"""Reference SQL (DuckDB dialect) for the model-build jobs.

Each constant states, over views named after the input tables
(``yellow_trips``, ``green_trips``, ``taxi_zones``), what the matching job in
``farebox.plans.models`` returns.  The tests run both and compare.
"""

from __future__ import annotations


def _fare_sum(airport: bool) -> str:
    parts = [
        "COALESCE(fare_amount, 0)",
        "COALESCE(extra, 0)",
        "COALESCE(mta_tax, 0)",
        "COALESCE(tip_amount, 0)",
        "COALESCE(tolls_amount, 0)",
        "COALESCE(improvement_surcharge, 0)",
        "COALESCE(congestion_surcharge, 0)",
    ]
    if airport:
        parts.append("COALESCE(airport_fee, 0)")
    parts.append("cbd_congestion_fee")
    expr = parts[0]
    for p in parts[1:]:
        expr = f"({expr} + {p})"
    return expr


def _staged_fleet(fleet: str) -> str:
    yellow = fleet == "yellow"
    ts = "tpep" if yellow else "lpep"
    table = "yellow_trips" if yellow else "green_trips"
    calc = _fare_sum(airport=yellow)
    trip_type = "NULL::BIGINT" if yellow else "CAST(trip_type AS BIGINT)"
    trip_type_desc = (
        "NULL::VARCHAR"
        if yellow
        else "CASE WHEN trip_type = 1 THEN 'Street-hail' WHEN trip_type = 2 THEN 'Dispatch' ELSE 'Unknown' END"
    )
    airport_fee = "CAST(Airport_fee AS DOUBLE)" if yellow else "NULL::DOUBLE"
    is_airport = "(airport_fee > 0)" if yellow else "FALSE"
    return f"""
    SELECT
        vendor_id, _source_file, pickup_datetime, dropoff_datetime, trip_type,
        {trip_type_desc} AS trip_type_desc,
        passenger_count, trip_distance, rate_code_id, store_and_fwd_flag,
        pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax,
        tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
        airport_fee, cbd_congestion_fee, total_amount, trip_duration_min,
        calculated_total,
        total_amount - calculated_total AS reporting_gap,
        CASE WHEN abs(total_amount - calculated_total) <= 0.01 THEN 'reconciled'
             WHEN total_amount > calculated_total THEN 'underreported_components'
             ELSE 'overcounted_components' END AS reconciliation_status,
        COALESCE(fare_amount <= 0 OR trip_distance <= 0 OR total_amount <= 0
                 OR trip_duration_min <= 0 OR passenger_count <= 0, FALSE) AS is_invalid_trip,
        CASE payment_type WHEN 0 THEN 'Flex Fare' WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash'
             WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
             WHEN 6 THEN 'Voided' ELSE 'Other' END AS payment_type_desc,
        CASE rate_code_id WHEN 1 THEN 'Standard' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
             WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Negotiated' WHEN 6 THEN 'Group Ride'
             ELSE 'Unknown' END AS rate_code_desc,
        {is_airport} AS is_airport_trip,
        '{fleet}' AS taxi_type
    FROM (
        SELECT *, {calc} AS calculated_total
        FROM (
            SELECT
                CAST(VendorID AS BIGINT) AS vendor_id,
                _source_file,
                {ts}_pickup_datetime AS pickup_datetime,
                {ts}_dropoff_datetime AS dropoff_datetime,
                {trip_type} AS trip_type,
                CAST(passenger_count AS BIGINT) AS passenger_count,
                CAST(trip_distance AS DOUBLE) AS trip_distance,
                CAST(RatecodeID AS BIGINT) AS rate_code_id,
                store_and_fwd_flag,
                CAST(PULocationID AS BIGINT) AS pu_location_id,
                CAST(DOLocationID AS BIGINT) AS do_location_id,
                CAST(payment_type AS BIGINT) AS payment_type,
                fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, congestion_surcharge,
                {airport_fee} AS airport_fee,
                COALESCE(cbd_congestion_fee, 0) AS cbd_congestion_fee,
                total_amount,
                date_sub('minute', {ts}_pickup_datetime, {ts}_dropoff_datetime) AS trip_duration_min
            FROM {table}
        )
    )"""


STAGED_YELLOW_SQL = _staged_fleet("yellow")
STAGED_GREEN_SQL = _staged_fleet("green")
STAGED_UNION_SQL = f"{STAGED_YELLOW_SQL}\n    UNION ALL\n{STAGED_GREEN_SQL}"

_SURVIVOR_ORDER = """_source_file ASC NULLS LAST, trip_type ASC NULLS LAST,
            trip_type_desc ASC NULLS LAST, passenger_count ASC NULLS LAST,
            trip_distance ASC NULLS LAST, rate_code_id ASC NULLS LAST,
            store_and_fwd_flag ASC NULLS LAST, payment_type ASC NULLS LAST,
            extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST,
            tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
            congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST,
            cbd_congestion_fee ASC NULLS LAST, trip_duration_min ASC NULLS LAST,
            calculated_total ASC NULLS LAST, reporting_gap ASC NULLS LAST,
            reconciliation_status ASC NULLS LAST, is_invalid_trip ASC NULLS LAST,
            payment_type_desc ASC NULLS LAST, rate_code_desc ASC NULLS LAST,
            is_airport_trip ASC NULLS LAST"""

_TS_TEXT = "strftime({c}, '%Y-%m-%d %H:%M:%S.%f')"


def _key_text(c: str, kind: str) -> str:
    if kind == "ts":
        inner = _TS_TEXT.format(c=c)
    elif kind == "dec":
        inner = f"CAST(CAST({c} AS DECIMAL(38,9)) AS VARCHAR)"
    else:
        inner = f"CAST({c} AS VARCHAR)"
    return f"COALESCE({inner}, '__null__')"


TRIP_ID_SQL = "md5(concat_ws('-', " + ", ".join(
    _key_text(c, k)
    for c, k in [
        ("pickup_datetime", "ts"),
        ("dropoff_datetime", "ts"),
        ("pu_location_id", "int"),
        ("do_location_id", "int"),
        ("vendor_id", "int"),
        ("taxi_type", "str"),
        ("fare_amount", "dec"),
        ("total_amount", "dec"),
    ]
) + "))"


def fact_sql(staged_sql: str = STAGED_UNION_SQL, extra_filter: str = "TRUE", order_prefix: str = "") -> str:
    """The fact over a staged relation; ``extra_filter`` restricts candidates and
    ``order_prefix`` puts extra sort keys ahead of the survivor order."""
    return f"""
    SELECT
        {TRIP_ID_SQL} AS trip_id,
        t.pickup_datetime, t.dropoff_datetime, t.pu_location_id, t.do_location_id,
        t.vendor_id, t.taxi_type, t.payment_type, t.payment_type_desc, t.rate_code_id,
        t.rate_code_desc, t._source_file,
        pu.Borough AS pu_borough, pu.Zone AS pu_zone, dz.Borough AS do_borough, dz.Zone AS do_zone,
        CASE WHEN t.pickup_datetime IS NULL THEN NULL
             WHEN hour(t.pickup_datetime) BETWEEN 7 AND 9 THEN 'morning_rush'
             WHEN hour(t.pickup_datetime) BETWEEN 17 AND 19 THEN 'evening_rush'
             WHEN hour(t.pickup_datetime) BETWEEN 0 AND 5 THEN 'overnight'
             ELSE 'off_peak' END AS time_slot,
        CAST(hour(t.pickup_datetime) AS BIGINT) AS hour_of_day,
        dayname(t.pickup_datetime) AS day_of_week_name,
        CASE WHEN t.pickup_datetime IS NULL THEN NULL
             ELSE dayofweek(t.pickup_datetime) IN (0, 6) END AS is_weekend,
        t.passenger_count, t.trip_distance, t.trip_duration_min, t.is_airport_trip,
        t.fare_amount, t.tip_amount, t.total_amount, t.calculated_total, t.reporting_gap,
        t.reconciliation_status,
        t.total_amount / NULLIF(t.trip_distance, 0) AS revenue_per_mile,
        t.total_amount / NULLIF(CAST(t.trip_duration_min AS DOUBLE), 0) AS revenue_per_min,
        t.tip_amount / NULLIF(t.fare_amount, 0) AS tip_rate,
        t.total_amount / NULLIF(CAST(t.passenger_count AS DOUBLE), 0) AS revenue_per_passenger
    FROM (
        SELECT * FROM (
            SELECT s.*, row_number() OVER (
                PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
                    vendor_id, taxi_type, CAST(fare_amount AS DECIMAL(38,9)),
                    CAST(total_amount AS DECIMAL(38,9))
                ORDER BY {order_prefix}{_SURVIVOR_ORDER}) AS rn
            FROM ({staged_sql}) s
            WHERE NOT is_invalid_trip AND payment_type IN (1, 2) AND ({extra_filter})
        ) WHERE rn = 1
    ) t
    LEFT JOIN taxi_zones pu ON t.pu_location_id = pu.LocationID
    LEFT JOIN taxi_zones dz ON t.do_location_id = dz.LocationID"""


FACT_TRIPS_SQL = fact_sql()

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones"""

DIM_TIME_SQL = f"""
SELECT hour_timestamp,
    CAST(hour(hour_timestamp) AS BIGINT) AS hour_of_day,
    CAST(dayofweek(hour_timestamp) + 1 AS BIGINT) AS day_of_week_num,
    dayname(hour_timestamp) AS day_of_week_name,
    CAST(month(hour_timestamp) AS BIGINT) AS month,
    CAST(year(hour_timestamp) AS BIGINT) AS year,
    COALESCE(dayofweek(hour_timestamp) IN (0, 6), FALSE) AS is_weekend,
    CASE WHEN hour(hour_timestamp) BETWEEN 7 AND 9 THEN 'morning_rush'
         WHEN hour(hour_timestamp) BETWEEN 17 AND 19 THEN 'evening_rush'
         WHEN hour(hour_timestamp) BETWEEN 0 AND 5 THEN 'overnight'
         ELSE 'off_peak' END AS time_slot
FROM (SELECT DISTINCT date_trunc('hour', pickup_datetime) AS hour_timestamp
      FROM ({STAGED_UNION_SQL}))"""


def with_fact(body: str, fact: str = FACT_TRIPS_SQL) -> str:
    return f"WITH fct AS ({fact})\n{body}"


MART_ZONE_DEMAND_SQL = with_fact("""
SELECT pu_zone, pu_borough, time_slot, day_of_week_name, is_weekend, taxi_type,
    count(*) AS total_trips, sum(total_amount) AS gross_revenue,
    avg(revenue_per_mile) AS avg_revenue_per_mile, avg(trip_distance) AS avg_trip_distance,
    avg(trip_duration_min) AS avg_trip_duration_min
FROM fct GROUP BY ALL""")

MART_REVENUE_SQL = with_fact("""
SELECT pu_borough, rate_code_desc, CAST(year(pickup_datetime) AS BIGINT) AS year,
    CAST(month(pickup_datetime) AS BIGINT) AS month, taxi_type,
    count(*) AS total_trips, sum(total_amount) AS gross_revenue, avg(total_amount) AS avg_fare,
    sum(CASE WHEN is_airport_trip THEN total_amount ELSE 0 END) AS airport_revenue,
    avg(CASE WHEN is_airport_trip THEN total_amount END) AS avg_airport_fare,
    avg(CASE WHEN NOT is_airport_trip THEN total_amount END) AS avg_standard_fare,
    avg(revenue_per_mile) AS avg_revenue_per_mile,
    CAST(count(*) FILTER (WHERE is_airport_trip) AS DOUBLE) / count(*) AS airport_trip_share
FROM fct GROUP BY ALL""")

MART_DRIVER_PERFORMANCE_SQL = with_fact("""
SELECT pu_zone, pu_borough, hour_of_day, time_slot, is_weekend, taxi_type,
    count(*) AS total_trips, avg(trip_duration_min) AS avg_trip_duration_min,
    avg(revenue_per_mile) AS avg_revenue_per_mile, avg(revenue_per_min) AS avg_revenue_per_min,
    sum(total_amount) AS gross_revenue,
    CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT hour_of_day), 0) AS trips_per_hour
FROM fct GROUP BY ALL""")

MART_DEMAND_PATTERNS_SQL = with_fact("""
SELECT *, CAST(rank() OVER (ORDER BY total_trips DESC) AS BIGINT) AS demand_rank FROM (
    SELECT day_of_week_name, hour_of_day, time_slot, is_weekend, taxi_type,
        count(*) AS total_trips, sum(total_amount) AS gross_revenue,
        avg(trip_duration_min) AS avg_trip_duration_min,
        avg(revenue_per_mile) AS avg_revenue_per_mile,
        CAST(min(dayofweek(pickup_datetime)) + 1 AS BIGINT) AS day_of_week_num
    FROM fct GROUP BY ALL)""")

MART_CUSTOMER_BEHAVIOR_SQL = with_fact("""
SELECT payment_type, payment_type_desc, vendor_id, taxi_type, total_trips, avg_tip_rate,
    avg_tip_amount, avg_revenue_per_passenger,
    CAST(total_trips AS DOUBLE) / sum(total_trips) OVER () AS payment_type_share, gross_revenue
FROM (
    SELECT payment_type, payment_type_desc, vendor_id, taxi_type, count(*) AS total_trips,
        avg(CASE WHEN payment_type = 1 THEN tip_rate END) AS avg_tip_rate,
        avg(CASE WHEN payment_type = 1 THEN tip_amount END) AS avg_tip_amount,
        avg(revenue_per_passenger) AS avg_revenue_per_passenger,
        sum(total_amount) AS gross_revenue
    FROM fct GROUP BY ALL)""")

BUILD_ALL_MODELS_SQL = f"""
SELECT 'dim_zones' AS model, (SELECT count(*) FROM ({DIM_ZONES_SQL})) AS row_count
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM ({DIM_TIME_SQL}))
UNION ALL SELECT 'fct_trips', (SELECT count(*) FROM ({FACT_TRIPS_SQL}))
UNION ALL SELECT 'mart_zone_demand', (SELECT count(*) FROM ({MART_ZONE_DEMAND_SQL}))
UNION ALL SELECT 'mart_revenue', (SELECT count(*) FROM ({MART_REVENUE_SQL}))
UNION ALL SELECT 'mart_driver_performance', (SELECT count(*) FROM ({MART_DRIVER_PERFORMANCE_SQL}))
UNION ALL SELECT 'mart_demand_patterns', (SELECT count(*) FROM ({MART_DEMAND_PATTERNS_SQL}))
UNION ALL SELECT 'mart_customer_behavior', (SELECT count(*) FROM ({MART_CUSTOMER_BEHAVIOR_SQL}))"""
