"""DuckDB reference SQL for ``queries.audits``."""

from metricroll.queries.common_sql import (
    COUNTABLE_EVENT_FILTER,
    HOUR_EXPR,
    JANUARY_FILTER,
    KNOWN_SERIES_FILTER,
    SERIES_COLUMNS_SQL,
    between,
    dense_counts_sql,
    null_safe_join_condition,
)

_NULL_DIMENSION = f"({SERIES_COLUMNS_SQL.replace(',', ' IS NULL OR')} IS NULL)"

SOURCE_QUALITY_AUDIT = f"""
SELECT institution_id, count(*) AS n_rows, count(*) - count(served_id) AS null_id,
       count(*) - count(served_ts) AS null_time, count(*) - count(served_date) AS null_date,
       count(*) FILTER ({_NULL_DIMENSION}) AS null_dimension,
       count(*) FILTER (served_date <> served_ts::DATE) AS date_mismatch,
       count(*) FILTER (updated_ts < served_ts) AS loaded_early,
       count(*) - count(DISTINCT whole_row) AS extra_copies, count(*) FILTER (known IS NOT TRUE) AS uncatalogued
FROM (SELECT *, o AS whole_row, bool_or({KNOWN_SERIES_FILTER}) OVER (PARTITION BY {SERIES_COLUMNS_SQL}) AS known FROM offers_served o)
GROUP BY ALL
"""

SCRIPT_COUNT_DIFFERENCES = f"""
SELECT *, CASE WHEN {_NULL_DIMENSION} THEN 'null_dimension'
               WHEN NOT {between("2024-01-01 11:00", "2024-01-30 11:00", "hour")} THEN 'outside_window'
               ELSE 'served_date' END AS cause
FROM (
    SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL},
           count(*) FILTER (served_date BETWEEN '2024-01-01' AND '2024-01-30' AND NOT {_NULL_DIMENSION})
               AS script_value,
           count(*) FILTER ({between("2024-01-01 11:00", "2024-01-30 11:00")}) AS new_value
    FROM (SELECT * FROM offers_served QUALIFY bool_or({KNOWN_SERIES_FILTER}) OVER (PARTITION BY {SERIES_COLUMNS_SQL}))
    WHERE {COUNTABLE_EVENT_FILTER} GROUP BY ALL
)
WHERE script_value <> new_value
"""

PLACEMENT_RATES = """
SELECT served_ts::DATE AS day, source_channel_id, channel_id, count(*) AS n_rows,
       count(*) FILTER (transaction_id > 1) AS n_placed, count(*) FILTER (source_transaction_id > 1) AS n_source_placed,
       count(*) FILTER (transaction_id > 1 AND source_transaction_id > 1) AS n_both,
       n_placed / n_rows AS placed_share, count(DISTINCT institution_id) AS n_institutions
FROM offers_served WHERE served_ts IS NOT NULL GROUP BY day, source_channel_id, channel_id
"""

LATE_LOSS_REPORT = f"""
SELECT run_ts, institution_id, count(*) AS n_events, count(*) FILTER (updated_ts > run_ts) AS n_lost,
       n_lost / n_events AS lost_share,
       count(DISTINCT ({HOUR_EXPR}, {SERIES_COLUMNS_SQL})) FILTER (updated_ts > run_ts) AS short_points
FROM (
    SELECT *, {HOUR_EXPR} + INTERVAL 97 HOUR AS due, due::DATE + TIME '11:05:00' AS same_day,
           if(same_day >= due, same_day, same_day + INTERVAL 1 DAY) AS run_ts
    FROM offers_served WHERE {COUNTABLE_EVENT_FILTER}
)
GROUP BY run_ts, institution_id
"""

LAG_TRADEOFF = f"""
WITH lags AS (SELECT unnest([0, 24, 48, 72, 96, 120, 145, 168]) AS lag_hours),
points AS (
    SELECT lag_hours, count(*) AS n,
           count(*) FILTER (updated_ts IS NULL OR updated_ts <= {HOUR_EXPR} + to_hours(lag_hours + 1)) AS on_time
    FROM lags JOIN offers_served ON {COUNTABLE_EVENT_FILTER} GROUP BY lag_hours, {HOUR_EXPR}, {SERIES_COLUMNS_SQL}
)
SELECT lag_hours, count(*) FILTER (on_time = n) AS n_complete, count(*) FILTER (on_time > 0 AND on_time < n) AS n_short,
       count(*) FILTER (on_time = 0) AS n_false_zero, sum(on_time) / sum(n) AS event_share
FROM lags LEFT JOIN points USING (lag_hours) GROUP BY ALL
"""

RECOMMENDED_LAG = f"""
WITH lags AS (
    SELECT institution_id, greatest(0, ceil((epoch_us(updated_ts) - epoch_us({HOUR_EXPR})) / 3.6e9) - 1)::BIGINT AS lag
    FROM offers_served WHERE {COUNTABLE_EVENT_FILTER} AND updated_ts IS NOT NULL
)
SELECT institution_id, count(*) AS n_events,
       list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS lag_50,
       list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS lag_95,
       list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS lag_99,
       max(lag) AS lag_max, count(*) FILTER (lag <= 96) / count(*) AS share_within_96
FROM lags GROUP BY institution_id
"""

OUTAGE_SPANS = f"""
SELECT min(hour) AS span_from, max(hour) + INTERVAL 1 HOUR AS span_to, count(*) AS n_hours,
       count(*) * (SELECT count(DISTINCT [{SERIES_COLUMNS_SQL}]) FROM offers_served WHERE {KNOWN_SERIES_FILTER}) AS missing_points
FROM (
    SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS span
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR) hours(hour)
    WHERE hour NOT IN (SELECT {HOUR_EXPR} FROM offers_served WHERE {JANUARY_FILTER})
)
GROUP BY span
"""

SILENT_SERIES_SPANS = f"""
SELECT {SERIES_COLUMNS_SQL}, min(hour) FILTER (value = 0) AS first_hour, max(hour) AS last_hour, count(*) - 1 AS n_points,
       max(value) AS value_before, max(hour) = max(final_hour) AS ongoing
FROM (
    SELECT *, count(*) FILTER (value > 0) OVER (PARTITION BY {SERIES_COLUMNS_SQL} ORDER BY hour) AS span,
           max(hour) OVER () AS final_hour
    FROM ({dense_counts_sql()})
)
WHERE span > 0 GROUP BY {SERIES_COLUMNS_SQL}, span HAVING n_points >= 24
"""

SERIES_CHURN = f"""
WITH active AS (SELECT DISTINCT served_date, {SERIES_COLUMNS_SQL} FROM offers_served WHERE {KNOWN_SERIES_FILTER})
SELECT served_date, n_active, count(*) FILTER (born = served_date) AS n_new,
       count(*) FILTER (ended = served_date) AS n_last, count(*) FILTER (born <= served_date) AS n_known,
       count(*) FILTER (ended < served_date) AS n_retired
FROM (SELECT served_date, count(*) AS n_active FROM active GROUP BY ALL)
JOIN (SELECT min(served_date) AS born, max(served_date) AS ended FROM active GROUP BY {SERIES_COLUMNS_SQL}) ON true
GROUP BY ALL
"""

ZERO_FILL_COST = f"""
SELECT institution_id, count(*) AS n_series, count(*) FILTER (total = 0) AS n_silent_series,
       sum(n)::BIGINT AS n_points, sum(zeros)::BIGINT AS n_zero, sum(total)::BIGINT AS value_total,
       n_zero / nullif(n_points, 0) AS zero_share
FROM (
    SELECT known.*, count(value) AS n, count(*) FILTER (value = 0) AS zeros, coalesce(sum(value), 0) AS total
    FROM (SELECT DISTINCT {SERIES_COLUMNS_SQL} FROM offers_served WHERE {KNOWN_SERIES_FILTER}) known
    LEFT JOIN ({dense_counts_sql()}) points ON {null_safe_join_condition(SERIES_COLUMNS_SQL, "points", "known")}
    GROUP BY ALL
)
GROUP BY institution_id
"""

LARGEST_WEEKLY_DROPS = f"""
WITH counts AS (SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL}, count(served_id) AS n FROM offers_served GROUP BY ALL),
falls AS (
    SELECT earlier.hour + INTERVAL 168 HOUR AS hour, earlier.* EXCLUDE (hour, n),
           earlier.n AS value_before, coalesce(later.n, 0) AS value, value_before - value AS fall
    FROM counts earlier
    LEFT JOIN counts later ON later.hour = earlier.hour + INTERVAL 168 HOUR AND {null_safe_join_condition(SERIES_COLUMNS_SQL, "earlier", "later")}
)
SELECT hour::DATE AS day, (row_number() OVER (
           PARTITION BY hour::DATE ORDER BY fall DESC, hour, {SERIES_COLUMNS_SQL.replace(",", " NULLS FIRST,")} NULLS FIRST
       ))::INT AS rank_no, *
FROM falls WHERE fall > 0 AND {between("2024-01-08", "2024-01-31", "hour")} QUALIFY rank_no <= 20
"""
