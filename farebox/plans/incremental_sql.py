"""Reference SQL (DuckDB dialect) for the incremental jobs in ``farebox.plans.incremental``.

A refresh after each landing only ever inserts keys above the mark, and the
mark after a step is the latest eligible pickup landed so far; the SQL states
the landing-order result with that rule, which the tests also check against a
literal step-by-step replay.
"""

from __future__ import annotations

from farebox.plans.models_sql import FACT_TRIPS_SQL, STAGED_UNION_SQL, fact_sql

_FILE_MONTH = "regexp_extract(_source_file, '(\\d{4}-\\d{2})', 1)"

_LANDED = f"""(
    SELECT s.*, l.step AS _step FROM ({STAGED_UNION_SQL}) s
    JOIN (SELECT file_name, row_number() OVER (ORDER BY landed_at NULLS LAST, file_name) - 1 AS step
          FROM landing_files WHERE published) l ON s._source_file = l.file_name)"""

_MARKED = f"""(
    SELECT c.* FROM {_LANDED} c
    JOIN (SELECT _step, max(m) OVER (ORDER BY _step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
          FROM (SELECT _step, max(pickup_datetime) AS m FROM {_LANDED}
                WHERE NOT is_invalid_trip AND payment_type IN (1, 2) GROUP BY _step)) k
      ON c._step = k._step
    WHERE k.mark_before IS NULL OR c.pickup_datetime > k.mark_before)"""

REFRESH_FCT_TRIPS_SQL = fact_sql(_MARKED, order_prefix="_step ASC, ")

NEW_TRIPS_AFTER_HIGH_WATER_MARK_SQL = f"""WITH s AS ({STAGED_UNION_SQL}),
f AS ({fact_sql(STAGED_UNION_SQL, extra_filter=f"{_FILE_MONTH} BETWEEN '2024-01' AND '2024-09'")})
SELECT * FROM s WHERE NOT is_invalid_trip AND payment_type IN (1, 2)
  AND ((SELECT max(pickup_datetime) FROM f) IS NULL OR pickup_datetime > (SELECT max(pickup_datetime) FROM f))"""

UPSERT_FCT_TRIPS_SQL = f"""WITH target AS ({fact_sql(STAGED_UNION_SQL, extra_filter=f"{_FILE_MONTH} < '2025-01'")}),
full_fact AS ({FACT_TRIPS_SQL}),
upd AS (SELECT * REPLACE (CASE WHEN payment_type = 1 THEN tip_amount + 1.0 ELSE tip_amount END AS tip_amount)
        FROM full_fact WHERE pickup_datetime >= TIMESTAMP '2024-12-01')
SELECT * FROM target WHERE trip_id NOT IN (SELECT trip_id FROM upd)
UNION ALL SELECT * FROM upd"""

REBUILD_FCT_MONTHS_SQL = f"""WITH start AS ({REFRESH_FCT_TRIPS_SQL}),
full_fact AS ({FACT_TRIPS_SQL})
SELECT * FROM start WHERE strftime(pickup_datetime, '%Y-%m') NOT IN ('2024-07', '2024-12')
   OR pickup_datetime IS NULL
UNION ALL
SELECT * FROM full_fact WHERE strftime(pickup_datetime, '%Y-%m') IN ('2024-07', '2024-12')"""

LATE_ARRIVAL_AUDIT_SQL = f"""WITH r AS ({REFRESH_FCT_TRIPS_SQL}), f AS ({FACT_TRIPS_SQL})
SELECT f.taxi_type, f._source_file, count(*) AS full_trips,
    count(*) FILTER (WHERE r.trip_id IS NOT NULL) AS refreshed_trips,
    count(*) - count(*) FILTER (WHERE r.trip_id IS NOT NULL) AS lost_trips,
    sum(CASE WHEN r.trip_id IS NULL THEN f.total_amount ELSE 0 END) AS lost_revenue
FROM f LEFT JOIN (SELECT DISTINCT trip_id FROM r) r ON f.trip_id = r.trip_id
GROUP BY f.taxi_type, f._source_file"""

_MONTHS = "(SELECT strftime(m, '%Y-%m') AS step_month, row_number() OVER (ORDER BY m) - 1 AS step FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-05-01', INTERVAL 1 MONTH)) AS m))"

INCREMENTAL_VS_FULL_BUILD_SQL = f"""WITH months AS {_MONTHS},
c AS (SELECT s.*, months.step AS _step FROM ({STAGED_UNION_SQL}) s
      JOIN months ON {_FILE_MONTH} = months.step_month
      WHERE NOT is_invalid_trip AND payment_type IN (1, 2)),
marks AS (SELECT _step, max(m) OVER (ORDER BY _step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
          FROM (SELECT _step, max(pickup_datetime) AS m FROM c GROUP BY _step)),
keys AS (SELECT min(c._step) AS first_step,
             arg_min(k.mark_before IS NULL OR c.pickup_datetime > k.mark_before, c._step) AS taken
         FROM c JOIN marks k ON c._step = k._step
         GROUP BY c.pickup_datetime, c.dropoff_datetime, c.pu_location_id, c.do_location_id, c.vendor_id,
                  c.taxi_type, CAST(c.fare_amount AS DECIMAL(38,9)), CAST(c.total_amount AS DECIMAL(38,9))),
per_step AS (SELECT first_step AS step, count(*) AS n_keys, count(*) FILTER (WHERE taken) AS n_taken FROM keys GROUP BY 1),
cum AS (SELECT months.step_month,
            CAST(sum(COALESCE(n_taken, 0)) OVER (ORDER BY months.step) AS BIGINT) AS fact_rows,
            CAST(sum(COALESCE(n_keys, 0)) OVER (ORDER BY months.step) AS BIGINT) AS full_build_rows
        FROM months LEFT JOIN per_step ON months.step = per_step.step)
SELECT step_month, fact_rows, full_build_rows, full_build_rows - fact_rows AS missing, CAST(0 AS BIGINT) AS extra FROM cum"""


REFRESH_MARTS_BY_MONTH_SQL = f"""
WITH files AS (SELECT file_name, row_number() OVER (ORDER BY landed_at NULLS LAST, file_name) AS place FROM landing_files WHERE published),
trips AS (
    SELECT s.*, f.place, year(pickup_datetime) AS y, month(pickup_datetime) AS m
    FROM ({STAGED_UNION_SQL}) s JOIN files f ON s._source_file = f.file_name
    WHERE NOT is_invalid_trip AND payment_type IN (1, 2)),
firsts AS (
    SELECT y, m, min(place) AS first, max(total_amount) AS total FROM trips
    GROUP BY y, m, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, vendor_id, taxi_type,
        CAST(fare_amount AS DECIMAL(38,9)), CAST(total_amount AS DECIMAL(38,9))),
touched AS (SELECT DISTINCT _source_file AS file_name, place, y, m FROM trips)
SELECT file_name, t.y AS year, t.m AS month, count(*) FILTER (first = place) AS new_trips,
    count(*) FILTER (first <= place) AS month_trips, coalesce(sum(total) FILTER (first <= place), 0) AS month_revenue
FROM touched t JOIN firsts k ON t.y IS NOT DISTINCT FROM k.y AND t.m IS NOT DISTINCT FROM k.m
GROUP BY file_name, t.y, t.m"""
