"""DuckDB SQL queries that reproduce the final output of the jobs in ``queries.streams``."""

from metricroll.queries.common_sql import (
    COUNTABLE_EVENT_FILTER,
    HOUR_EXPR,
    KNOWN_SERIES_FILTER,
    LOAD_NUMBER_SQL,
    SERIES_COLUMNS_SQL,
    dense_counts_sql,
    points,
)
from metricroll.queries.storage_sql import INGEST_SERVED_LINES


def _closed_hours_end_sql(predicate: str = "true") -> str:
    """Return a subquery for the end of the last closed hour, based on the rows matching ``predicate``."""
    return f"(SELECT date_trunc('hour', max(served_ts) - INTERVAL 96 HOUR) FROM offers_served WHERE {predicate})"


STREAM_HOURLY_COUNTS = f"""
SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL}, count(served_id) AS value
FROM offers_served WHERE served_ts < {_closed_hours_end_sql()} GROUP BY ALL
"""

STREAM_DISTINCT_COUNTS = f"""
SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL}, count(DISTINCT served_id) AS value
FROM offers_served WHERE {COUNTABLE_EVENT_FILTER} AND served_ts < {_closed_hours_end_sql(COUNTABLE_EVENT_FILTER)} GROUP BY ALL
"""

_FIRST_WAVE = "updated_ts < '2024-01-20 11:00'"

STREAM_RESTART_LATE_ROWS = f"""
SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL}, count(served_id) AS value, wave
FROM (SELECT *, if(served_ts < {_closed_hours_end_sql(_FIRST_WAVE)}, 1, 2) AS wave FROM offers_served)
WHERE served_ts < {_closed_hours_end_sql()} AND (wave = 2 OR {_FIRST_WAVE})
GROUP BY ALL
"""

STREAM_DENSE_DELIVERY = points(
    f"served_ts >= '2024-01-01' AND served_ts < {_closed_hours_end_sql()}"
)

STREAM_LOAD_CLOCK_COUNTS = f"""
WITH kept AS (
    SELECT *, {HOUR_EXPR} AS hour, hour + INTERVAL 97 HOUR AS deadline
    FROM offers_served WHERE served_ts IS NOT NULL AND updated_ts IS NOT NULL
)
SELECT hour, {SERIES_COLUMNS_SQL}, count(served_id) FILTER (updated_ts <= deadline) AS value,
       count(served_id) FILTER (updated_ts > deadline) AS late_value
FROM kept WHERE deadline < (SELECT max(updated_ts) FROM kept) GROUP BY ALL
"""

STREAM_PROVISIONAL_COUNTS = f"""
SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL}, count(served_id) AS value, max(updated_ts) AS last_updated_ts,
       count(DISTINCT {LOAD_NUMBER_SQL})::INT AS n_waves
FROM offers_served WHERE served_ts IS NOT NULL GROUP BY ALL
"""

STREAM_LINE_COUNTS = f"""
SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL}, count(served_id) AS value
FROM ({INGEST_SERVED_LINES}) WHERE served_ts IS NOT NULL GROUP BY ALL
"""

STREAM_NEW_SERIES = f"""
SELECT * FROM (
    SELECT {SERIES_COLUMNS_SQL}, {LOAD_NUMBER_SQL} AS wave, min(served_ts) AS first_served_ts FROM offers_served WHERE {KNOWN_SERIES_FILTER} GROUP BY ALL
)
QUALIFY wave = min(wave) OVER (PARTITION BY {SERIES_COLUMNS_SQL})
"""

STREAM_SILENCE_ALERTS = f"""
SELECT * FROM (
    SELECT *, lead(silent_since) OVER (PARTITION BY {SERIES_COLUMNS_SQL} ORDER BY silent_since) AS resumed_ts
    FROM (SELECT DISTINCT {SERIES_COLUMNS_SQL}, served_ts AS silent_since FROM offers_served WHERE served_ts < {_closed_hours_end_sql()})
)
WHERE coalesce(resumed_ts, {_closed_hours_end_sql()}) > silent_since + INTERVAL 24 HOUR
"""

STREAM_BATCH_STATUS = """
SELECT site_id, run_no, batch_no, count(*) AS n_posts, min(posted_ts) AS first_posted_ts,
       min(posted_ts) FILTER (status BETWEEN 200 AND 299) AS accepted_ts,
       last(status ORDER BY posted_ts, status NULLS FIRST) AS last_status
FROM (SELECT DISTINCT * FROM post_log) GROUP BY ALL
"""


def _handover_summary_sql(load_no: int) -> str:
    run_time = f"[TIMESTAMP '2024-01-11', TIMESTAMP '2024-01-21', TIMESTAMP '2024-03-01'][{LOAD_NUMBER_SQL}]"

    def valid_rows_filter(last_load: int) -> str:
        return f"(served_ts <= {run_time} AND {LOAD_NUMBER_SQL} <= {last_load})"

    def high_water_mark_sql(last_load: int) -> str:
        closed_hours_end = f"(SELECT max({HOUR_EXPR}) - INTERVAL 96 HOUR FROM offers_served WHERE {valid_rows_filter(last_load)})"
        scheduled_bounds = ["TIMESTAMP '2024-01-02'", "TIMESTAMP '2024-01-07'"]
        return (
            scheduled_bounds[last_load]
            if last_load < 2
            else f"greatest({scheduled_bounds[1]}, {closed_hours_end})"
        )

    start = high_water_mark_sql(load_no - 1)
    end = high_water_mark_sql(load_no)
    load_row_count_sql = (
        f"SELECT count(*) FROM offers_served WHERE {LOAD_NUMBER_SQL} = {load_no}"
    )
    return f"""
    SELECT {load_no} AS load_no, {start} AS window_from, {end} AS window_to,
           count(*) AS n_points, coalesce(sum(value), 0)::BIGINT AS value_total,
           ({load_row_count_sql} AND {valid_rows_filter(load_no)} IS NOT TRUE) AS n_quarantined,
           ({load_row_count_sql} AND {valid_rows_filter(load_no)} AND served_ts < {start}) AS n_late
    FROM ({dense_counts_sql(f"served_ts >= {start} AND served_ts < {end}", valid_rows_filter(load_no))})
    """


SCHEDULE_TO_STREAM_HANDOVER = " UNION ALL ".join(map(_handover_summary_sql, (1, 2, 3)))
