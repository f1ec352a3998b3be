"""DuckDB SQL equivalents of the queries in ``queries.storage``."""

from metricroll.queries.common_sql import (
    HOUR_EXPR,
    KNOWN_SERIES_FILTER,
    LOAD_NUMBER_SQL,
    SERIES_COLUMNS_SQL,
    between,
    dense_counts_sql,
    seen_at,
    strict_cast,
)
from metricroll.schema import EVENT_SCHEMA

STAGED_ROLLUP_BY_DATE = f"""
SELECT hour, {SERIES_COLUMNS_SQL}, strftime(hour, '%Y-%m-%d %H:%M:%S') || '+' || {SERIES_COLUMNS_SQL.replace(",", " || '+' ||")} AS match_key,
       if(match_key IS NULL, 0, value) AS srv_count
FROM ({dense_counts_sql("served_date BETWEEN '2024-01-01' AND '2024-01-30' AND served_ts IS NOT NULL")})
"""

DENSE_CSV_EXPORT = f"""
SELECT row_number() OVER (ORDER BY hour, {SERIES_COLUMNS_SQL.replace(",", " NULLS FIRST,")} NULLS FIRST) AS line_no, *
FROM ({dense_counts_sql()})
"""

_TYPES = {"bigint": "BIGINT", "date": "DATE", "timestamp_ntz": "TIMESTAMP"}
_FIELDS = [
    (f.name, f"fields[{n}]", _TYPES[f.dataType.simpleString()])
    for n, f in enumerate(EVENT_SCHEMA, start=1)
]

INGEST_SERVED_LINES = f"""
WITH split AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN string_split(line, ',')] AS fields FROM served_lines
), typed AS (
    SELECT *, {", ".join(f"{strict_cast(raw_expr, type_name)} AS {column}" for column, raw_expr, type_name in _FIELDS)} FROM split
), checked AS (
    SELECT *, CASE
        WHEN fields[1] = 'served_id' THEN 'header'
        WHEN len(fields) <> 16 THEN 'bad_shape'
        WHEN {" OR ".join(f"({column} IS NULL AND {raw_expr} IS NOT NULL)" for column, raw_expr, _ in _FIELDS)} THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT file_name, line_no, status, {", ".join(f"if(status = 'ok', {c}, NULL) AS {c}" for c in EVENT_SCHEMA.names)}
FROM checked
"""

CHANGED_ROWS_EXTRACT = f"""
SELECT {LOAD_NUMBER_SQL} AS extract_no, * FROM offers_served WHERE {between("2024-01-01", "2024-03-01", "updated_ts")}
"""

SERVED_MIRROR_UPSERT = f"""
SELECT * FROM offers_served WHERE served_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY served_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ["updated_ts", *EVENT_SCHEMA.names])}
) = 1
"""

SERIES_CATALOGUE_UPSERT = f"""
SELECT {SERIES_COLUMNS_SQL}, min(served_date) AS first_date, max(served_date) AS last_date, count(*) AS n_rows,
       min({LOAD_NUMBER_SQL}) AS added_in
FROM offers_served WHERE {KNOWN_SERIES_FILTER} GROUP BY ALL
"""

RESTATE_LATE_HOURS = f"""
SELECT *, CASE WHEN value_before IS NULL THEN 'inserted' WHEN value <> value_before THEN 'updated'
               ELSE 'unchanged' END AS change_kind
FROM (
    SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL},
           (sum((served_id IS NOT NULL)::INT)
               FILTER (updated_ts IS NULL OR updated_ts < '2024-01-20 11:00'))::BIGINT AS value_before,
           count(served_id) AS value
    FROM offers_served WHERE served_ts IS NOT NULL GROUP BY ALL
)
"""

REPLAY_WINDOW = dense_counts_sql(
    between("2024-01-01", "2024-01-25 11:00"),
    f"served_ts < '2024-01-25 11:00' AND {seen_at('2024-01-29 11:05')}",
)

BACKFILL_WINDOW_PLAN = f"""
WITH RECURSIVE totals AS MATERIALIZED (
    SELECT hour, row_number() OVER (ORDER BY hour) AS hours_so_far,
           (sum(n) OVER (ORDER BY hour))::BIGINT AS rows_so_far, ceil(sum(n) OVER () / 20) AS budget
    FROM (SELECT {HOUR_EXPR} AS hour, count(*) AS n FROM offers_served
          WHERE {between("2015-01-01", "2024-01-31")} GROUP BY ALL)
), ends(window_no, window_to, hours_done, rows_done) AS (
    SELECT 0::BIGINT, TIMESTAMP '2015-01-01', 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT window_no + 1, max(hour) + INTERVAL 1 HOUR, max(hours_so_far), max(rows_so_far)
    FROM ends JOIN totals ON hours_so_far - hours_done BETWEEN 1 AND 120
    WHERE hours_so_far = hours_done + 1 OR rows_so_far - rows_done <= budget
    GROUP BY window_no
)
SELECT window_no, lag(window_to) OVER in_order AS window_from, window_to,
       hours_done - lag(hours_done) OVER in_order AS n_hours, rows_done - lag(rows_done) OVER in_order AS n_rows
FROM ends WINDOW in_order AS (ORDER BY window_no) QUALIFY window_no > 0
"""

PARTITIONED_EVENT_ARCHIVE = f"""
SELECT served_ts::DATE AS event_day, count(*) AS n_rows, count(DISTINCT {LOAD_NUMBER_SQL})::INT AS n_loads,
       count(*) FILTER (served_date <> served_ts::DATE) AS n_misdated,
       count(served_id) FILTER ({between("2024-01-11 11:00", "2024-01-16 11:00")}) AS window_value
FROM offers_served GROUP BY ALL
"""
