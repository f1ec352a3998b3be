"""DuckDB reference SQL for ``queries.rollups``."""

from metricroll.queries.common_sql import (
    COUNTABLE_EVENT_FILTER,
    HOUR_EXPR,
    JANUARY_FILTER,
    KNOWN_SERIES_FILTER,
    SERIES_COLUMNS_SQL,
    STANDARD_METRIC_NAME_SQL,
    body,
    dense_counts_sql,
    name,
    point_json,
    points,
    null_safe_join_condition,
)

DENSE_ROLLUP = dense_counts_sql()

DENSE_ROLLUP_CALENDAR = f"""
WITH counts AS (SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL}, count(served_id) AS n FROM offers_served WHERE {JANUARY_FILTER} GROUP BY ALL)
SELECT hours.hour, known.*, coalesce(n, 0) AS value, hours.hour IN (SELECT hour FROM counts) AS hour_observed
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR) hours(hour)
JOIN (SELECT DISTINCT {SERIES_COLUMNS_SQL} FROM offers_served WHERE {KNOWN_SERIES_FILTER}) known ON true
LEFT JOIN counts ON counts.hour = hours.hour AND {null_safe_join_condition(SERIES_COLUMNS_SQL, "counts", "known")}
"""

DENSE_ROLLUP_LIVE_SERIES = f"""
SELECT hours.hour, {SERIES_COLUMNS_SQL}, sum(CASE WHEN own = hours.hour THEN n ELSE 0 END)::BIGINT AS value
FROM (SELECT DISTINCT {HOUR_EXPR} AS hour FROM offers_served WHERE {JANUARY_FILTER}) hours
JOIN (SELECT {HOUR_EXPR} AS own, {SERIES_COLUMNS_SQL}, count(served_id) AS n FROM offers_served GROUP BY ALL)
  ON own BETWEEN hours.hour - INTERVAL 167 HOUR AND hours.hour
GROUP BY hours.hour, {SERIES_COLUMNS_SQL}
"""

HOURLY_COUNTS = f"""
SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL}, count(served_id) AS value, count(*) AS n_rows FROM offers_served GROUP BY ALL
"""

SERIES_CATALOGUE = f"SELECT DISTINCT {SERIES_COLUMNS_SQL}, {STANDARD_METRIC_NAME_SQL} AS name FROM offers_served WHERE {KNOWN_SERIES_FILTER}"

DEDUPLICATED_HOURLY_COUNTS = f"""
SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL}, count(*) AS raw_value, count(*) FILTER (age = 1) AS value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY served_id
        ORDER BY updated_ts DESC NULLS LAST, served_ts DESC, {SERIES_COLUMNS_SQL.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST
    ) AS age
    FROM offers_served WHERE {COUNTABLE_EVENT_FILTER}
)
GROUP BY ALL
"""

_WIDE_KEYS = """hour, institution_id, source_channel_id, channel_id, source_location_id, location_id,
    source_display_id, display_id, placement_flag, source_placement_flag, method_id, source_method_id"""

WIDE_HOURLY_COUNTS = f"""
SELECT {_WIDE_KEYS}, count(*) AS n_rows
FROM (
    SELECT *, {HOUR_EXPR} AS hour, if(transaction_id > 1, 1, 0) AS placement_flag,
           if(source_transaction_id > 1, 1, 0) AS source_placement_flag
    FROM offers_served WHERE {JANUARY_FILTER}
)
GROUP BY ALL
"""

WIDE_COUNTS_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY {_WIDE_KEYS.replace(",", " NULLS FIRST,")} NULLS FIRST) AS row_no, *
FROM ({WIDE_HOURLY_COUNTS}) QUALIFY row_no <= 1000
"""

OBSERVED_HOURS = f"""
SELECT hour, strftime(hour, '%Y-%m-%d %H:%M:%S') AS hour_text, epoch(hour)::BIGINT AS epoch_seconds,
       count(*) AS n_rows, count(DISTINCT [{SERIES_COLUMNS_SQL}]) AS n_series,
       hour IN (TIMESTAMP '2024-01-01 10:00:00', TIMESTAMP '2024-01-30 10:00:00') AS is_partial
FROM (SELECT *, {HOUR_EXPR} AS hour FROM offers_served)
WHERE served_ts BETWEEN '2024-01-01 10:59:07' AND '2024-01-30 10:59:07'
GROUP BY hour
"""

HOURLY_SUBTOTALS = f"""
SELECT {HOUR_EXPR} AS hour, depth::INT AS depth, if(depth >= 1, institution_id, NULL) AS institution_id,
       if(depth >= 2, channel_id, NULL) AS channel_id, if(depth >= 3, location_id, NULL) AS location_id,
       if(depth >= 4, display_id, NULL) AS display_id, if(depth >= 5, method_id, NULL) AS method_id,
       count(served_id) AS value
FROM (SELECT *, unnest(range(6)) AS depth FROM offers_served WHERE served_ts IS NOT NULL)
GROUP BY ALL
"""

DAILY_SERIES_TOTALS = f"""
SELECT hour::DATE AS day, {SERIES_COLUMNS_SQL}, sum(n)::BIGINT AS value, count(*)::INT AS active_hours,
       first(hour ORDER BY n DESC, hour) AS peak_hour, max(n) AS peak_value
FROM (SELECT {HOUR_EXPR} AS hour, {SERIES_COLUMNS_SQL}, count(*) AS n FROM offers_served WHERE {COUNTABLE_EVENT_FILTER} GROUP BY ALL)
GROUP BY ALL
"""

EVENTS_METRIC_POINTS = f"""
SELECT known.event_type, {name(ver="1", EventType="known.event_type", what="'events_per_hour'")} AS name,
       epoch(hours.hour)::BIGINT AS timestamp, count(events.event_id) AS value
FROM (SELECT DISTINCT date_trunc('hour', ts) AS hour FROM events WHERE ts IS NOT NULL) hours
JOIN (SELECT DISTINCT event_type FROM events WHERE year(ts) > 2014) known ON true
LEFT JOIN events ON date_trunc('hour', ts) = hours.hour AND {null_safe_join_condition("event_type", "events", "known")}
GROUP BY ALL
"""

METRIC_POINTS_JSON = f"""
SELECT row_number() OVER (ORDER BY timestamp, name) AS seq, timestamp, {point_json()} AS point_json FROM ({points()})
"""

RUN_TOTALS = f"""
SELECT count(*) AS n_points, count(*) FILTER (value = 0) AS n_zero, coalesce(sum(value), 0)::BIGINT AS value_total,
       first(name ORDER BY timestamp, name) AS first_name, min(timestamp) AS first_timestamp,
       first(value ORDER BY timestamp, name) AS first_point_value,
       last(name ORDER BY timestamp, name) AS last_name, max(timestamp) AS last_timestamp,
       last(value ORDER BY timestamp, name) AS last_point_value
FROM ({points()})
"""

_SHORT_NAME = name(
    InstitutionID="institution_id",
    LocationID="location_id",
    DisplayID="display_id",
    MarkServedMethodID="method_id",
)
_SHORT_JSON = point_json(tags="'{}'")

SHORT_POINTS_JSON = f"""
SELECT {_SHORT_NAME} AS name, epoch(hour)::BIGINT AS timestamp, value, {_SHORT_JSON} AS point_json
FROM ({dense_counts_sql(series="institution_id, location_id, display_id, method_id")})
"""

NEWEST_FIRST_BATCHES = f"""
SELECT place // 1000 AS batch_no, count(*) AS n_points, sum(value)::BIGINT AS value_total,
       max(timestamp) AS newest_timestamp, min(timestamp) AS oldest_timestamp,
       sha256({body(point_json(), "place")}) AS body_sha256
FROM (SELECT *, row_number() OVER (ORDER BY timestamp DESC, name DESC) - 1 AS place FROM ({points()}))
GROUP BY ALL
"""
