"""Reference SQL (DuckDB dialect) for the manifest jobs in ``farebox.plans.ingest``."""

SELECT_PERIOD_FILES_SQL = """
SELECT file_name, period, landed_at FROM landing_files
WHERE taxi_type = 'yellow' AND published AND period BETWEEN '2024-01' AND '2025-06'"""

_COLS = """cols AS (
    SELECT file_name, taxi_type, landed_at, u.pos, u.column_name, u.column_type, lower(u.column_name) AS k
    FROM landing_files,
         LATERAL (SELECT unnest(range(1, len(column_names) + 1)) AS pos,
                         unnest(column_names) AS column_name, unnest(column_types) AS column_type) u
    WHERE published),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY taxi_type, k ORDER BY landed_at NULLS LAST, file_name, pos) AS r FROM cols)
    WHERE r = 1),
target AS (
    SELECT taxi_type, k, column_name, column_type, file_name AS first_file,
        CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY landed_at NULLS LAST, file_name, pos) AS BIGINT) AS ordinal
    FROM firsts)"""

RAW_SCHEMA_EVOLUTION_SQL = f"""WITH {_COLS}
SELECT t.taxi_type, t.column_name, t.ordinal, t.column_type, t.first_file,
    count(DISTINCT c.file_name) AS files_with_column,
    count(DISTINCT CASE WHEN c.column_type <> t.column_type THEN c.file_name END) AS files_with_other_type
FROM target t JOIN cols c ON c.taxi_type = t.taxi_type AND c.k = t.k
GROUP BY t.taxi_type, t.column_name, t.ordinal, t.column_type, t.first_file"""

ALIGN_FILE_SCHEMA_SQL = f"""WITH {_COLS}
SELECT f.file_name, t.column_name AS target_column, t.ordinal, c.column_name AS source_column,
    c.column_type AS source_type,
    CASE WHEN c.column_name IS NULL THEN 'null_fill'
         WHEN c.column_type <> t.column_type THEN 'cast'
         WHEN c.column_name <> t.column_name THEN 'rename' ELSE 'copy' END AS action
FROM (SELECT file_name, taxi_type FROM landing_files WHERE published) f
JOIN target t ON t.taxi_type = f.taxi_type
LEFT JOIN cols c ON c.file_name = f.file_name AND c.k = t.k"""

FILE_ARRIVAL_LAG_SQL = """
WITH m AS (SELECT *, row_number() OVER (ORDER BY landed_at NULLS LAST, file_name) AS place FROM landing_files WHERE published)
SELECT file_name, taxi_type, period, landed_at,
    date_diff('day', CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH, CAST(landed_at AS DATE)) AS lag_days,
    (SELECT count(*) FROM m o WHERE o.period > m.period AND o.place < m.place) AS newer_files_before
FROM m"""
