"""DuckDB reference SQL for ``queries.runs``."""

from metricroll.queries.common_sql import (
    HOUR_EXPR,
    KNOWN_SERIES_FILTER,
    SERIES_COLUMNS_SQL,
    STANDARD_METRIC_NAME_SQL,
    TAGS_LITERAL,
    between,
    dense_counts_sql,
    is_json_object,
    name,
    points,
    null_safe_join_condition,
    seen_at,
)
from metricroll.schema import EVENT_SCHEMA

_FIRST_WINDOW = between("2024-01-11 11:00", "2024-01-16 11:00")
_TOTALS = "count(*) AS n_points, coalesce(sum(value), 0)::BIGINT AS value_total"
_OLDEST_FIRST = "(row_number() OVER (ORDER BY timestamp, name) - 1) // 1000 AS batch_no"


def _window_bounds_sql(start: str, end: str) -> str:
    return f"TIMESTAMP '{start}' AS window_from, TIMESTAMP '{end}' AS window_to"


FIRST_RUN_DELIVERY = f"SELECT *, {TAGS_LITERAL} AS tags FROM ({points(_FIRST_WINDOW)})"

DRY_RUN_MANIFEST = f"""
SELECT batch_no, {_TOTALS},
       min(timestamp) AS first_timestamp, first(name ORDER BY timestamp, name) AS first_name,
       max(timestamp) AS last_timestamp, last(name ORDER BY timestamp, name) AS last_name
FROM (SELECT *, {_OLDEST_FIRST} FROM ({points(between("2024-01-01", "2024-01-30 10:00"))}))
GROUP BY batch_no
"""

INCREMENTAL_RUNS = " UNION ALL ".join(
    f"""
    SELECT {run_id}::BIGINT AS run_id, 'run-000000{run_id}' AS run_label, {_window_bounds_sql(start, end)},
           epoch(window_to - window_from) AS window_seconds, {_TOTALS}
    FROM ({dense_counts_sql(between(start, end), seen_at(run_time))})
    """
    for run_id, run_time, start, end in [
        (1, "2024-01-10 11:05", "2024-01-01 11:00", "2024-01-06 11:00"),
        (2, "2024-01-11 11:05", "2024-01-06 11:00", "2024-01-07 11:00"),
        (3, "2024-01-12 11:05", "2024-01-07 11:00", "2024-01-08 11:00"),
        (4, "2024-01-22 11:05", "2024-01-08 11:00", "2024-01-18 11:00"),
        (5, "2024-02-04 11:05", "2024-01-18 11:00", "2024-01-31 11:00"),
    ]
)

CATCH_UP_RUN = f"""
SELECT name, count(*) AS n_points, count(*) FILTER (value = 0) AS n_zero, sum(value)::BIGINT AS value_total,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ({points(between("2024-01-01", "2024-02-01 11:00"))})
GROUP BY name
"""

CHANGED_LAG_RUNS = (
    "".join(
        f"""
    SELECT {call_no} AS call_no, '{outcome}' AS outcome, {_window_bounds_sql(start, end)}, {_TOTALS},
           if(outcome = 'dry', window_from, window_to) AS pointer_after
    FROM ({dense_counts_sql(between(start, end))})
    UNION ALL
    """
        for call_no, outcome, start, end in [
            (1, "sent", "2024-01-01 11:00", "2024-01-06 11:00"),
            (2, "dry", "2024-01-06 11:00", "2024-01-17 11:00"),
            (3, "sent", "2024-01-06 11:00", "2024-01-17 11:00"),
            (5, "sent", "2024-01-17 11:00", "2024-01-30 10:00"),
            (6, "sent", "2024-01-30 10:00", "2024-01-30 14:00"),
        ]
    )
    + "SELECT 4, 'skipped', NULL, NULL, 0, 0, TIMESTAMP '2024-01-17 11:00'"
)

RESUME_FAILED_DELIVERY = f"""
SELECT run_id::BIGINT AS run_id, batch_no, {_TOTALS},
       if(run_id = 1 AND batch_no < count(*) OVER (PARTITION BY run_id) // 2, 1, 2) AS accepted_in
FROM (
    SELECT 1 AS run_id, value, {_OLDEST_FIRST}
    FROM ({points(_FIRST_WINDOW, seen_at("2024-01-20 11:05"))})
    UNION ALL
    SELECT 2, value, {_OLDEST_FIRST}
    FROM ({points(between("2024-01-16 11:00", "2024-01-17 11:00"), seen_at("2024-01-21 11:05"))})
)
GROUP BY run_id, batch_no
"""

REFUSED_BATCH_QUARANTINE = " UNION ALL ".join(f"""
    SELECT {run_id}::BIGINT AS run_id, {_TOTALS}, count(*) FILTER (batch_no % 7 = 2) AS lost_points,
           coalesce(sum(value) FILTER (batch_no % 7 = 2), 0)::BIGINT AS lost_value,
           epoch_ms(1000 * min(timestamp)) AS first_hour, first(name ORDER BY timestamp, name) AS first_name,
           first(value ORDER BY timestamp, name) AS first_point_value,
           epoch_ms(1000 * max(timestamp)) AS last_hour, last(name ORDER BY timestamp, name) AS last_name,
           last(value ORDER BY timestamp, name) AS last_point_value
    FROM (SELECT *, {_OLDEST_FIRST} FROM ({points(between(f"2024-01-{start} 11:00", f"2024-01-{end} 11:00"))}))
    """ for run_id, start, end in [(1, 11, 16), (2, 16, 17), (3, 17, 30)])

_ID_COLUMNS = [
    field.name for field in EVENT_SCHEMA if field.dataType.simpleString() == "bigint"
]

CONFIGURED_JOBS_RUN = f"""
WITH usable AS (
    SELECT spec_id, [list_position({_ID_COLUMNS}, d.column_name) FOR d IN dims] AS places,
           TIMESTAMP '2024-01-20 11:00'
               - to_hours(if(regexp_full_match(lag_hours, '[0-9]{{1,4}}'), try_cast(lag_hours AS INT), 96))
               AS window_to,
           window_to - INTERVAL 5 DAY AS window_from
    FROM metric_specs
    WHERE what IS NOT NULL AND ver IS NOT NULL AND timestamp_format IS NOT NULL AND {is_json_object("tags")}
      AND len(dims) > 0
      AND len(dims) = len([d FOR d IN dims IF d.label IS NOT NULL AND list_contains({_ID_COLUMNS}, d.column_name)])
), keyed AS (
    SELECT spec_id, list_select([{", ".join(_ID_COLUMNS)}], places) AS series, served_id, {KNOWN_SERIES_FILTER} AS known,
           if(served_ts >= window_from AND served_ts < window_to, {HOUR_EXPR}, NULL) AS hour
    FROM usable JOIN offers_served ON true
), per_series AS (
    SELECT spec_id, count(served_id) FILTER (hour IS NOT NULL) AS n
    FROM keyed GROUP BY spec_id, series HAVING bool_or(known)
), sent AS (
    SELECT spec_id, window_from, window_to, count(n) AS n_series, coalesce(sum(n), 0)::BIGINT AS value_total
    FROM usable LEFT JOIN per_series USING (spec_id) GROUP BY ALL
)
SELECT spec_id, if(n_series IS NULL, 'refused', 'sent') AS status, window_from, window_to, n_series,
       n_series * coalesce(n_hours, 0) AS n_points, value_total
FROM metric_specs
LEFT JOIN sent USING (spec_id)
LEFT JOIN (SELECT spec_id, count(DISTINCT hour) AS n_hours FROM keyed GROUP BY ALL) USING (spec_id)
"""

_OFFER_NAME = name(
    ver="1",
    InstitutionID="institution_id",
    OfferID="offer_id",
    SourceChannelID="source_channel_id",
    LocationID="location_id",
    SourceDisplayID="source_display_id",
    DisplayID="display_id",
    MarkServedMethodID="method_id",
    SourceMarkServedMethodID="source_method_id",
    what="'offerserved_counts_per_hour'",
)

OFFER_POINTS_DELIVERY = f"""
SELECT {_OFFER_NAME} AS name, epoch({HOUR_EXPR})::BIGINT AS timestamp, count(*) AS value, {TAGS_LITERAL} AS tags
FROM offers_served WHERE served_ts IS NOT NULL GROUP BY ALL
"""

_WIDE_NAME = name(
    ver="1",
    InstitutionID="institution_id",
    SourceChannelID="source_channel_id",
    ChannelID="channel_id",
    SourceLocationID="source_location_id",
    LocationID="location_id",
    SourceDisplayID="source_display_id",
    DisplayID="display_id",
    Trxn_Placement_Flag="if(transaction_id > 1, 1, 0)",
    SourceTrxn_Placement_Flag="if(source_transaction_id > 1, 1, 0)",
    MarkServedMethodID="method_id",
    SourceMarkServedMethodID="source_method_id",
    what="'offerserved_counts_per_hour'",
)

WIDE_POINTS_DELIVERY = f"""
SELECT {_WIDE_NAME} AS name, epoch({HOUR_EXPR})::BIGINT AS timestamp, count(*) AS value, {TAGS_LITERAL} AS tags
FROM offers_served WHERE {between("2024-01-01", "2024-02-01 11:00")} GROUP BY ALL
"""

SHIPPED_POINTS_RECOUNT = f"""
SELECT name, timestamp, coalesce(value, 0) AS shipped_value, coalesce(n, 0) AS current_value
FROM ({points(_FIRST_WINDOW, seen_at("2024-01-20 11:05:07"))})
FULL JOIN (
    SELECT {STANDARD_METRIC_NAME_SQL} AS name, epoch({HOUR_EXPR})::BIGINT AS timestamp, count(served_id) AS n
    FROM offers_served own
    WHERE {_FIRST_WINDOW} AND EXISTS (FROM offers_served other WHERE {KNOWN_SERIES_FILTER} AND {null_safe_join_condition(SERIES_COLUMNS_SQL, "own", "other")})
    GROUP BY ALL
) USING (name, timestamp)
WHERE shipped_value <> current_value
"""
