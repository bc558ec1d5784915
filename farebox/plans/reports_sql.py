"""Reference SQL (DuckDB dialect) for the report and audit jobs in ``farebox.plans.reports``."""

from __future__ import annotations

from farebox.operators.staging import STAGED_NAMES
from farebox.plans.models_sql import (
    DIM_ZONES_SQL,
    FACT_TRIPS_SQL,
    MART_CUSTOMER_BEHAVIOR_SQL,
    MART_DEMAND_PATTERNS_SQL,
    MART_DRIVER_PERFORMANCE_SQL,
    MART_REVENUE_SQL,
    MART_ZONE_DEMAND_SQL,
    STAGED_UNION_SQL,
)


def _wmean(v: str) -> str:
    return f"sum(CASE WHEN {v} IS NOT NULL THEN {v} * total_trips END) / NULLIF(sum(CASE WHEN {v} IS NOT NULL THEN total_trips END), 0)"


REPORT_NORTH_STAR_SQL = f"""WITH m AS ({MART_ZONE_DEMAND_SQL})
SELECT pu_borough, time_slot, CAST(sum(total_trips) AS BIGINT) AS total_trips,
    sum(gross_revenue) AS gross_revenue, {_wmean('avg_revenue_per_mile')} AS avg_revenue_per_mile
FROM m GROUP BY ALL"""

BOROUGH_ONLY_ZONE_DEMAND_SQL = f"""WITH m AS ({MART_ZONE_DEMAND_SQL})
SELECT pu_borough, time_slot, day_of_week_name, is_weekend, taxi_type,
    CAST(sum(total_trips) AS BIGINT) AS total_trips, sum(gross_revenue) AS gross_revenue,
    {_wmean('avg_revenue_per_mile')} AS avg_revenue_per_mile,
    {_wmean('avg_trip_distance')} AS avg_trip_distance,
    {_wmean('avg_trip_duration_min')} AS avg_trip_duration_min
FROM m GROUP BY ALL"""

REPORT_REVENUE_SQL = f"""WITH m AS ({MART_REVENUE_SQL}), fct AS ({FACT_TRIPS_SQL}),
t AS (SELECT rate_code_desc, taxi_type, CAST(sum(total_trips) AS BIGINT) AS total_trips,
        sum(gross_revenue) AS gross_revenue FROM m GROUP BY ALL),
f AS (SELECT rate_code_desc, taxi_type,
        avg(CASE WHEN is_airport_trip THEN total_amount END) AS avg_airport_total,
        avg(CASE WHEN NOT is_airport_trip THEN total_amount END) AS avg_standard_total
      FROM fct GROUP BY ALL)
SELECT t.rate_code_desc, t.taxi_type, total_trips, gross_revenue, avg_airport_total,
    avg_standard_total, avg_airport_total - avg_standard_total AS airport_premium
FROM t LEFT JOIN f ON t.rate_code_desc IS NOT DISTINCT FROM f.rate_code_desc
    AND t.taxi_type IS NOT DISTINCT FROM f.taxi_type"""

REPORT_DEMAND_SQL = f"""WITH m AS ({MART_DEMAND_PATTERNS_SQL}),
u AS (SELECT 'weekday' AS dimension, day_of_week_name, NULL::BIGINT AS hour_of_day,
        CAST(sum(total_trips) AS BIGINT) AS total_trips FROM m GROUP BY day_of_week_name
      UNION ALL
      SELECT 'hour', NULL::VARCHAR, hour_of_day, CAST(sum(total_trips) AS BIGINT) FROM m GROUP BY hour_of_day)
SELECT *, CAST(rank() OVER (PARTITION BY dimension ORDER BY total_trips DESC) AS BIGINT) AS trips_rank FROM u"""

REPORT_OPERATIONS_SQL = f"""WITH m AS ({MART_DRIVER_PERFORMANCE_SQL})
SELECT pu_zone, pu_borough, hour_of_day, CAST(sum(total_trips) AS BIGINT) AS total_trips,
    {_wmean('avg_trip_duration_min')} AS avg_trip_duration_min,
    {_wmean('avg_revenue_per_min')} AS avg_revenue_per_min
FROM m GROUP BY ALL"""

REPORT_CUSTOMERS_SQL = f"""WITH m AS ({MART_CUSTOMER_BEHAVIOR_SQL}), fct AS ({FACT_TRIPS_SQL}),
t AS (SELECT taxi_type, payment_type_desc, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM m GROUP BY ALL),
f AS (SELECT taxi_type, payment_type_desc,
        avg(CASE WHEN payment_type = 1 THEN tip_rate END) AS avg_tip_rate,
        avg(revenue_per_passenger) AS avg_revenue_per_passenger FROM fct GROUP BY ALL)
SELECT t.taxi_type, t.payment_type_desc, total_trips,
    CAST(total_trips AS DOUBLE) / sum(total_trips) OVER (PARTITION BY t.taxi_type) AS share,
    avg_tip_rate, avg_revenue_per_passenger
FROM t LEFT JOIN f ON t.taxi_type = f.taxi_type AND t.payment_type_desc = f.payment_type_desc"""

TOP_DEMAND_SLOTS_SQL = f"""WITH m AS ({MART_DEMAND_PATTERNS_SQL})
SELECT day_of_week_name, hour_of_day, time_slot, is_weekend, taxi_type, total_trips, demand_rank
FROM m WHERE demand_rank <= 10"""

TOP_ROUTES_BY_REVENUE_PER_MILE_SQL = f"""WITH fct AS ({FACT_TRIPS_SQL}),
r AS (SELECT taxi_type, pu_location_id, do_location_id, count(*) AS trips,
        avg(revenue_per_mile) AS avg_revenue_per_mile FROM fct GROUP BY ALL HAVING count(*) >= 50),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY taxi_type ORDER BY avg_revenue_per_mile DESC NULLS LAST) AS BIGINT) AS route_rank FROM r)
SELECT * FROM k WHERE route_rank <= 20"""

MONTHLY_REVENUE_TREND_SQL = f"""WITH m AS ({MART_REVENUE_SQL}),
t AS (SELECT year, month, taxi_type, CAST(sum(total_trips) AS BIGINT) AS total_trips,
        sum(gross_revenue) AS gross_revenue FROM m GROUP BY ALL)
SELECT a.year, a.month, a.taxi_type, a.total_trips, a.gross_revenue,
    a.gross_revenue - b.gross_revenue AS revenue_change
FROM t a LEFT JOIN t b ON a.taxi_type = b.taxi_type
    AND a.year * 12 + a.month - 1 = b.year * 12 + b.month"""

HASHED_LOCATION_TRIPS_SQL = f"""WITH fct AS ({FACT_TRIPS_SQL})
SELECT trip_id, pickup_datetime, taxi_type, total_amount,
    sha256(CAST(pu_location_id AS VARCHAR)) AS pu_location_hash,
    sha256(CAST(do_location_id AS VARCHAR)) AS do_location_hash
FROM fct"""

_FILE_MONTH = "NULLIF(regexp_extract(_source_file, '(\\d{4}-\\d{2})', 1), '')"

FARE_RECONCILIATION_SUMMARY_SQL = f"""WITH s AS ({STAGED_UNION_SQL})
SELECT taxi_type, vendor_id, {_FILE_MONTH} AS file_month, reconciliation_status,
    count(*) AS trips, sum(total_amount) AS total_reported, sum(calculated_total) AS total_itemised,
    sum(reporting_gap) AS gap_sum,
    sum(total_amount - COALESCE(fare_amount, 0) + COALESCE(extra, 0) + COALESCE(mta_tax, 0)
        + COALESCE(tip_amount, 0) + COALESCE(tolls_amount, 0) + COALESCE(improvement_surcharge, 0)
        + COALESCE(congestion_surcharge, 0) + COALESCE(cbd_congestion_fee, 0)) AS gap_as_coded_sum
FROM s GROUP BY ALL"""

INVALID_TRIP_BREAKDOWN_SQL = f"""WITH s AS (SELECT *, {_FILE_MONTH} AS file_month FROM ({STAGED_UNION_SQL})),
r AS (
    SELECT taxi_type, file_month, 'fare_not_positive' AS reason FROM s WHERE fare_amount <= 0
    UNION ALL SELECT taxi_type, file_month, 'distance_not_positive' FROM s WHERE trip_distance <= 0
    UNION ALL SELECT taxi_type, file_month, 'total_not_positive' FROM s WHERE total_amount <= 0
    UNION ALL SELECT taxi_type, file_month, 'duration_not_positive' FROM s WHERE trip_duration_min <= 0
    UNION ALL SELECT taxi_type, file_month, 'passengers_not_positive' FROM s WHERE passenger_count <= 0
    UNION ALL SELECT taxi_type, file_month, 'non_revenue_payment' FROM s WHERE payment_type IS NULL OR payment_type NOT IN (1, 2)
    UNION ALL SELECT taxi_type, file_month, 'any_invalid' FROM s WHERE is_invalid_trip)
SELECT taxi_type, file_month, reason, count(*) AS trips FROM r GROUP BY ALL"""

_KEY = """pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, vendor_id, taxi_type,
    CAST(fare_amount AS DECIMAL(38,9)), CAST(total_amount AS DECIMAL(38,9))"""

DUPLICATE_SUBMISSION_REPORT_SQL = f"""WITH c AS (SELECT * FROM ({STAGED_UNION_SQL}) WHERE NOT is_invalid_trip AND payment_type IN (1, 2)),
d AS (SELECT *, count(*) AS n FROM c GROUP BY ALL),
k AS (SELECT taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
        CAST(fare_amount AS DECIMAL(38,9)) AS f, CAST(total_amount AS DECIMAL(38,9)) AS t,
        sum(n) AS copies, count(*) AS full_rows FROM d GROUP BY ALL)
SELECT taxi_type, vendor_id, CAST(sum(copies) AS BIGINT) AS candidate_rows, count(*) AS distinct_keys,
    CAST(sum(copies) - count(*) AS BIGINT) AS removed, CAST(sum(copies - full_rows) AS BIGINT) AS exact_copies,
    count(*) FILTER (WHERE full_rows > 1) AS keys_with_differing_copies
FROM k GROUP BY ALL"""

RAW_TO_FACT_FUNNEL_SQL = f"""WITH s AS (SELECT *, {_FILE_MONTH} AS file_month FROM ({STAGED_UNION_SQL})),
fct AS ({FACT_TRIPS_SQL}),
a AS (SELECT taxi_type, file_month, count(*) AS raw_rows,
        count(*) FILTER (WHERE is_invalid_trip) AS invalid_rows,
        count(*) FILTER (WHERE NOT is_invalid_trip AND (payment_type IS NULL OR payment_type NOT IN (1, 2))) AS non_revenue_rows
      FROM s GROUP BY ALL),
c AS (SELECT taxi_type, file_month, count(*) AS cands FROM s WHERE NOT is_invalid_trip AND payment_type IN (1, 2) GROUP BY ALL),
k AS (SELECT taxi_type, file_month, count(*) AS keys FROM (
        SELECT DISTINCT taxi_type, file_month, {_KEY} FROM s WHERE NOT is_invalid_trip AND payment_type IN (1, 2)) GROUP BY ALL),
f AS (SELECT taxi_type, {_FILE_MONTH} AS file_month, count(*) AS fact_rows FROM fct GROUP BY ALL)
SELECT a.taxi_type, a.file_month, raw_rows, invalid_rows, non_revenue_rows,
    CAST(COALESCE(cands, 0) - COALESCE(keys, 0) AS BIGINT) AS duplicate_rows,
    CAST(COALESCE(fact_rows, 0) AS BIGINT) AS fact_rows
FROM a LEFT JOIN c ON a.taxi_type = c.taxi_type AND a.file_month IS NOT DISTINCT FROM c.file_month
LEFT JOIN k ON a.taxi_type = k.taxi_type AND a.file_month IS NOT DISTINCT FROM k.file_month
LEFT JOIN f ON a.taxi_type = f.taxi_type AND a.file_month IS NOT DISTINCT FROM f.file_month"""

VENDOR_SCORECARD_SQL = f"""WITH s AS ({STAGED_UNION_SQL}), fct AS ({FACT_TRIPS_SQL}),
b AS (SELECT taxi_type, vendor_id, count(*) AS staged_rows,
        count(*) FILTER (WHERE is_invalid_trip) AS inv,
        count(*) FILTER (WHERE reconciliation_status <> 'reconciled') AS unrec FROM s GROUP BY ALL),
c AS (SELECT * FROM s WHERE NOT is_invalid_trip AND payment_type IN (1, 2)),
d AS (SELECT taxi_type, vendor_id, count(*) - count(DISTINCT ({_KEY})) AS dups FROM c GROUP BY ALL),
f AS (SELECT taxi_type, vendor_id, count(*) AS ft, sum(total_amount) AS fr FROM fct GROUP BY ALL)
SELECT b.taxi_type, b.vendor_id, staged_rows, CAST(inv AS DOUBLE) / staged_rows AS invalid_share,
    CAST(unrec AS DOUBLE) / staged_rows AS unreconciled_share,
    CAST(COALESCE(dups, 0) AS BIGINT) AS duplicate_rows, CAST(COALESCE(ft, 0) AS BIGINT) AS fact_trips,
    COALESCE(fr, 0.0) AS fact_revenue, COALESCE(b.vendor_id IN (1, 2, 6, 7), FALSE) AS exempt
FROM b LEFT JOIN d ON b.taxi_type = d.taxi_type AND b.vendor_id IS NOT DISTINCT FROM d.vendor_id
LEFT JOIN f ON b.taxi_type = f.taxi_type AND b.vendor_id IS NOT DISTINCT FROM f.vendor_id"""


def _profile(fleet: str, table: str, ts: str) -> str:
    fm = _FILE_MONTH
    return f"""SELECT '{fleet}' AS taxi_type, _source_file, {fm} AS file_month, count(*) AS rows,
        min({ts}) AS min_pickup, max({ts}) AS max_pickup,
        count(*) FILTER (WHERE {ts} < CAST({fm} || '-01' AS TIMESTAMP)) AS rows_before_month,
        count(*) FILTER (WHERE {ts} >= CAST({fm} || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH) AS rows_after_month,
        count(*) FILTER (WHERE {ts} IS NULL) AS null_pickups,
        CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} x WHERE x._source_file = o._source_file)) AS BIGINT) AS exact_repeats
    FROM {table} o GROUP BY _source_file"""


SOURCE_FILE_PROFILE_SQL = (
    _profile("yellow", "yellow_trips", "tpep_pickup_datetime")
    + "\nUNION ALL\n"
    + _profile("green", "green_trips", "lpep_pickup_datetime")
)

ZONE_NAME_COLLISIONS_SQL = """
SELECT Zone AS zone, list_sort(list(DISTINCT CAST(LocationID AS BIGINT))) AS location_ids,
    list_sort(list(DISTINCT Borough)) AS boroughs, TRUE AS exact
FROM taxi_zones GROUP BY Zone HAVING count(DISTINCT LocationID) >= 2
UNION ALL
SELECT lower(trim(Zone)) AS zone, list_sort(list(DISTINCT CAST(LocationID AS BIGINT))),
    list_sort(list(DISTINCT Borough)), FALSE
FROM taxi_zones GROUP BY lower(trim(Zone)) HAVING count(DISTINCT Zone) > 1"""

MART_TOTALS_CONSISTENCY_SQL = f"""WITH fct AS ({FACT_TRIPS_SQL}),
ft AS (SELECT count(*) AS fact_trips, sum(total_amount) AS fact_revenue FROM fct),
m AS (
    SELECT 'mart_zone_demand' AS mart, CAST(sum(total_trips) AS BIGINT) AS mart_trips, sum(gross_revenue) AS rev, NULL::DOUBLE AS share FROM ({MART_ZONE_DEMAND_SQL})
    UNION ALL SELECT 'mart_revenue', CAST(sum(total_trips) AS BIGINT), sum(gross_revenue), NULL FROM ({MART_REVENUE_SQL})
    UNION ALL SELECT 'mart_driver_performance', CAST(sum(total_trips) AS BIGINT), sum(gross_revenue), NULL FROM ({MART_DRIVER_PERFORMANCE_SQL})
    UNION ALL SELECT 'mart_demand_patterns', CAST(sum(total_trips) AS BIGINT), sum(gross_revenue), NULL FROM ({MART_DEMAND_PATTERNS_SQL})
    UNION ALL SELECT 'mart_customer_behavior', CAST(sum(total_trips) AS BIGINT), sum(gross_revenue), sum(payment_type_share) FROM ({MART_CUSTOMER_BEHAVIOR_SQL}))
SELECT mart, mart_trips, fact_trips, rev AS mart_revenue_sum, fact_revenue,
    COALESCE(mart_trips = fact_trips AND abs(rev - fact_revenue) <= 1e-6 * greatest(abs(fact_revenue), 1.0)
             AND (share IS NULL OR abs(share - 1.0) <= 1e-9), FALSE) AS ok
FROM m, ft"""


DISPUTE_ADJUSTMENT_REPORT_SQL = f"""WITH s AS (
    SELECT *, regexp_extract(_source_file, '(\\d{{4}}-\\d{{2}})\\.parquet$', 1) AS file_month FROM ({STAGED_UNION_SQL}))
SELECT taxi_type, file_month, payment_type, payment_type_desc, count(*) AS trips,
    coalesce(sum(total_amount) FILTER (total_amount > 0), 0) AS charged_amount,
    count(*) FILTER (total_amount < 0) AS refunds,
    coalesce(sum(total_amount) FILTER (total_amount < 0), 0) AS refunded_amount,
    count(*) FILTER (total_amount < 0 AND EXISTS (
        SELECT 1 FROM s c WHERE c.pickup_datetime IS NOT DISTINCT FROM s.pickup_datetime
            AND c.dropoff_datetime IS NOT DISTINCT FROM s.dropoff_datetime
            AND c.pu_location_id IS NOT DISTINCT FROM s.pu_location_id
            AND c.do_location_id IS NOT DISTINCT FROM s.do_location_id
            AND c.vendor_id IS NOT DISTINCT FROM s.vendor_id AND c.taxi_type = s.taxi_type
            AND CAST(c.total_amount AS DECIMAL(38,9)) = -CAST(s.total_amount AS DECIMAL(38,9)))) AS matched_refunds
FROM s WHERE payment_type IS NULL OR payment_type NOT IN (1, 2) OR total_amount < 0
GROUP BY taxi_type, file_month, payment_type, payment_type_desc"""

ROUTE_DURATION_PROFILE_SQL = f"""WITH f AS (
    SELECT *, count(*) OVER (PARTITION BY pu_location_id, do_location_id) AS route_trips FROM ({FACT_TRIPS_SQL}))
SELECT pu_location_id, do_location_id, hour_of_day, count(*) AS trips,
    quantile_disc(trip_duration_min, 0.5) AS median_minutes, quantile_disc(trip_duration_min, 0.9) AS p90_minutes
FROM f WHERE route_trips >= 50 GROUP BY pu_location_id, do_location_id, hour_of_day"""

_MASKED = {"pu_location_id": "p.borough AS pu_borough", "do_location_id": "d.borough AS do_borough"}
BOROUGH_MASKED_TRIPS_SQL = f"""
SELECT {", ".join(_MASKED.get(c, f"s.{c}") for c in STAGED_NAMES)}
FROM ({STAGED_UNION_SQL}) s LEFT JOIN ({DIM_ZONES_SQL}) p ON p.location_id = s.pu_location_id
LEFT JOIN ({DIM_ZONES_SQL}) d ON d.location_id = s.do_location_id"""

CABS_ON_TRIP_BY_HOUR_SQL = f"""WITH t AS (
    SELECT taxi_type, pickup_datetime AS b, dropoff_datetime AS e FROM ({FACT_TRIPS_SQL}) WHERE pickup_datetime < dropoff_datetime),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', b), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM t),
p AS (SELECT *, greatest(b, hour_start) AS s, least(e, hour_start + INTERVAL 1 HOUR) AS f FROM h),
n AS (SELECT x.taxi_type, x.hour_start, x.s, count(*) AS cabs FROM (SELECT DISTINCT taxi_type, hour_start, s FROM p) x
    JOIN p y ON x.taxi_type = y.taxi_type AND x.hour_start = y.hour_start AND y.s <= x.s AND y.f > x.s GROUP BY ALL)
SELECT taxi_type, hour_start, count(*) FILTER (b >= hour_start) AS pickups,
    sum(epoch_us(f) - epoch_us(s)) / 3.6e9 AS mean_cabs,
    (SELECT max(cabs) FROM n WHERE n.taxi_type = p.taxi_type AND n.hour_start = p.hour_start) AS peak_cabs
FROM p GROUP BY taxi_type, hour_start"""

FLEET_SHARE_BY_BOROUGH_SQL = f"""WITH g AS (
    SELECT pu_borough, year(pickup_datetime) AS year, month(pickup_datetime) AS month, taxi_type, count(*) AS trips,
        sum(total_amount) AS gross_revenue FROM ({FACT_TRIPS_SQL}) GROUP BY ALL)
SELECT *, trips / sum(trips) OVER w AS trip_share, gross_revenue / nullif(sum(gross_revenue) OVER w, 0) AS revenue_share
FROM g WINDOW w AS (PARTITION BY pu_borough, year, month)"""

TIP_RATE_BY_HOUR_SQL = f"""
SELECT day_of_week_name, hour_of_day, taxi_type, count(*) AS card_trips, avg(tip_rate) AS avg_tip_rate
FROM ({FACT_TRIPS_SQL}) WHERE payment_type = 1 GROUP BY ALL"""

AIRPORT_TRIP_PROFILE_SQL = f"""WITH f AS ({FACT_TRIPS_SQL}),
s AS (SELECT hour_of_day, taxi_type, avg(total_amount) AS avg_standard_total FROM f WHERE NOT is_airport_trip GROUP BY ALL),
a AS (SELECT pu_zone, pu_borough, hour_of_day, taxi_type, count(*) AS trips, avg(total_amount) AS avg_total,
        avg(trip_distance) AS avg_distance, avg(tip_rate) FILTER (payment_type = 1) AS avg_tip_rate
      FROM f WHERE is_airport_trip GROUP BY ALL)
SELECT a.*, avg_standard_total, avg_total - avg_standard_total AS airport_premium
FROM a LEFT JOIN s ON s.taxi_type = a.taxi_type AND s.hour_of_day IS NOT DISTINCT FROM a.hour_of_day"""
