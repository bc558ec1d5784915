"""Reference SQL (DuckDB dialect) for the data-quality jobs in ``farebox.plans.checks``."""

from __future__ import annotations

from farebox.plans.models_sql import FACT_TRIPS_SQL, STAGED_GREEN_SQL, STAGED_UNION_SQL, STAGED_YELLOW_SQL

_CTES = f"""WITH sy AS ({STAGED_YELLOW_SQL}),
sg AS ({STAGED_GREEN_SQL}),
fct AS ({FACT_TRIPS_SQL})
"""

_NOT_NULL = ("vendor_id", "pickup_datetime", "dropoff_datetime", "total_amount",
             "pu_location_id", "do_location_id", "is_invalid_trip")

STAGING_NOT_NULL_VIOLATIONS_SQL = _CTES + "\nUNION ALL\n".join(
    f"SELECT '{fleet}' AS taxi_type, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
    for fleet, t in (("yellow", "sy"), ("green", "sg"))
    for c in _NOT_NULL
)

FCT_TRIP_ID_DUPLICATES_SQL = f"""WITH fct AS ({FACT_TRIPS_SQL})
SELECT trip_id, count(*) AS occurrences FROM fct WHERE trip_id IS NOT NULL
GROUP BY trip_id HAVING count(*) > 1"""

_ACCEPTED = (
    ("stg_yellow", "sy", "payment_type", "0, 1, 2, 3, 4, 5, 6"),
    ("stg_yellow", "sy", "taxi_type", "'yellow'"),
    ("stg_yellow", "sy", "reconciliation_status", "'reconciled', 'underreported_components', 'overcounted_components'"),
    ("stg_green", "sg", "payment_type", "0, 1, 2, 3, 4, 5, 6"),
    ("stg_green", "sg", "taxi_type", "'green'"),
    ("stg_green", "sg", "trip_type", "1, 2"),
    ("fct_trips", "fct", "taxi_type", "'yellow', 'green'"),
    ("fct_trips", "fct", "payment_type", "1, 2"),
)

ACCEPTED_VALUES_VIOLATIONS_SQL = _CTES + "\nUNION ALL\n".join(
    f"""SELECT '{target}' AS target, '{c}' AS column_name,
    count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})) AS violations,
    count(DISTINCT CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({vals}) THEN {c} END) AS distinct_bad_values
FROM {t}"""
    for target, t, c, vals in _ACCEPTED
)

ZONE_RELATIONSHIP_VIOLATIONS_SQL = f"""WITH s AS ({STAGED_UNION_SQL}),
r AS (SELECT taxi_type, 'pickup' AS role, pu_location_id AS location_id FROM s
      UNION ALL SELECT taxi_type, 'dropoff', do_location_id FROM s)
SELECT taxi_type, role, location_id, count(*) AS violations FROM r
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY ALL"""

TOTAL_RECONCILES_VIOLATIONS_SQL = f"""WITH sy AS ({STAGED_YELLOW_SQL})
SELECT vendor_id, count(*) AS violations, sum(reporting_gap) AS gap_sum FROM sy
WHERE reconciliation_status <> 'reconciled' AND vendor_id IS NOT NULL AND vendor_id NOT IN (1, 2, 6, 7)
GROUP BY vendor_id"""

POSITIVE_REVENUE_VIOLATIONS_SQL = f"""WITH fct AS ({FACT_TRIPS_SQL})
SELECT trip_id, total_amount, trip_distance, trip_duration_min FROM fct
WHERE total_amount <= 0 OR trip_distance <= 0 OR trip_duration_min <= 0"""

GREEN_AIRPORT_VIOLATIONS_SQL = f"""WITH sg AS ({STAGED_GREEN_SQL})
SELECT count(*) FILTER (WHERE is_airport_trip) AS violations FROM sg"""


def _report_rows() -> str:
    rows = []
    for fleet, t in (("yellow", "sy"), ("green", "sg")):
        target = f"stg_{fleet}"
        for c in _NOT_NULL:
            rows.append((f"not_null_{c}", "staging", target, c, "error", f"(SELECT count(*) FILTER (WHERE {c} IS NULL) FROM {t})"))
        for c in ("pu_location_id", "do_location_id"):
            rows.append((f"relationships_{c}", "staging", target, c, "error",
                         f"(SELECT count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT LocationID FROM taxi_zones)) FROM {t})"))
        rows.append(("accepted_values_payment_type", "staging", target, "payment_type", "error",
                     f"(SELECT count(*) FILTER (WHERE payment_type NOT IN (0,1,2,3,4,5,6)) FROM {t})"))
        rows.append(("accepted_values_taxi_type", "staging", target, "taxi_type", "error",
                     f"(SELECT count(*) FILTER (WHERE taxi_type <> '{fleet}') FROM {t})"))
        if fleet == "yellow":
            rows.append(("accepted_values_reconciliation_status", "staging", target, "reconciliation_status", "error",
                         f"(SELECT count(*) FILTER (WHERE reconciliation_status NOT IN ('reconciled','underreported_components','overcounted_components')) FROM {t})"))
        else:
            rows.append(("accepted_values_trip_type", "staging", target, "trip_type", "warn",
                         f"(SELECT count(*) FILTER (WHERE trip_type NOT IN (1, 2)) FROM {t})"))
    for c in ("trip_id", "pickup_datetime", "total_amount", "revenue_per_mile", "pu_borough"):
        rows.append((f"not_null_{c}", "fact", "fct_trips", c, "error", f"(SELECT count(*) FILTER (WHERE {c} IS NULL) FROM fct)"))
    rows.append(("unique_trip_id", "fact", "fct_trips", "trip_id", "error",
                 "(SELECT count(*) FROM (SELECT trip_id FROM fct WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1))"))
    rows.append(("accepted_values_taxi_type", "fact", "fct_trips", "taxi_type", "error",
                 "(SELECT count(*) FILTER (WHERE taxi_type NOT IN ('yellow','green')) FROM fct)"))
    rows.append(("accepted_values_payment_type", "fact", "fct_trips", "payment_type", "error",
                 "(SELECT count(*) FILTER (WHERE payment_type NOT IN (1, 2)) FROM fct)"))
    rows.append(("total_reconciles", "business", "stg_yellow", "reconciliation_status", "error",
                 "(SELECT count(*) FILTER (WHERE reconciliation_status <> 'reconciled' AND vendor_id NOT IN (1,2,6,7)) FROM sy)"))
    rows.append(("positive_revenue", "business", "fct_trips", None, "error",
                 "(SELECT count(*) FILTER (WHERE total_amount <= 0 OR trip_distance <= 0 OR trip_duration_min <= 0) FROM fct)"))
    rows.append(("green_no_airport", "business", "stg_green", "is_airport_trip", "error",
                 "(SELECT count(*) FILTER (WHERE is_airport_trip) FROM sg)"))
    out = []
    for name, layer, target, col, sev, expr in rows:
        colsql = "NULL::VARCHAR" if col is None else f"'{col}'"
        out.append(f"SELECT '{name}' AS check_name, '{layer}' AS layer, '{target}' AS target, {colsql} AS column_name, '{sev}' AS severity, CAST({expr} AS BIGINT) AS violations")
    return "\nUNION ALL\n".join(out)


QUALITY_REPORT_SQL = _CTES + f"""
SELECT check_name, layer, target, column_name, severity, violations,
    CASE WHEN violations = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM ({_report_rows()})"""


def _history_rows() -> str:
    """The report's checks, each per month: staged rows by their file's month, fact rows by pickup month."""
    file_month = "nullif(regexp_extract(_source_file, '(\\d{4}-\\d{2})\\.parquet$', 1), '')"
    months = {"sy": file_month, "sg": file_month, "fct": "strftime(pickup_datetime, '%Y-%m')"}
    zone = "{c} IS NOT NULL AND {c} NOT IN (SELECT LocationID FROM taxi_zones)"
    checks = []
    for target, t in (("stg_yellow", "sy"), ("stg_green", "sg")):
        checks += [(target, t, "not_null", c, f"{c} IS NULL") for c in _NOT_NULL]
        checks += [(target, t, "relationships", c, zone.format(c=c)) for c in ("pu_location_id", "do_location_id")]
    checks += [(target, t, "accepted_values", c, f"{c} NOT IN ({values})") for target, t, c, values in _ACCEPTED]
    checks += [("fct_trips", "fct", "not_null", c, f"{c} IS NULL")
               for c in ("trip_id", "pickup_datetime", "total_amount", "revenue_per_mile", "pu_borough")]
    checks += [
        ("stg_yellow", "sy", "total_reconciles", None, "reconciliation_status <> 'reconciled' AND vendor_id NOT IN (1, 2, 6, 7)"),
        ("fct_trips", "fct", "positive_revenue", None, "total_amount <= 0 OR trip_distance <= 0 OR trip_duration_min <= 0"),
        ("stg_green", "sg", "green_no_airport", None, "is_airport_trip"),
    ]
    out = [
        f"SELECT {months[t]} AS month, '{target}' AS target, '{rule}' AS rule, {f"'{c}'" if c else 'NULL'} AS column_name, "
        f"count(*) AS checked_rows, count(*) FILTER ({bad}) AS violations FROM {t} GROUP BY 1"
        for target, t, rule, c, bad in checks
    ]
    out.append(
        f"SELECT month, 'fct_trips', 'unique', 'trip_id', CAST(sum(n) AS BIGINT), count(*) FILTER (n > 1 AND trip_id IS NOT NULL) "
        f"FROM (SELECT {months['fct']} AS month, trip_id, count(*) AS n FROM fct GROUP BY 1, 2) GROUP BY month"
    )
    return "\nUNION ALL\n".join(out)


QUALITY_HISTORY_BY_MONTH_SQL = _CTES + f"""
SELECT month, target, rule, column_name, checked_rows, violations,
    CASE WHEN violations = 0 THEN 'pass' WHEN target = 'stg_green' AND column_name = 'trip_type' THEN 'warn' ELSE 'fail' END AS status
FROM ({_history_rows()})"""
