"""DuckDB SQL fragments shared by the reference queries for the built-in jobs.

The SQL defines expected results as simply as possible. It targets small datasets and omits the jobs' optimizations.
"""

from __future__ import annotations

SERIES_COLUMNS_SQL = "institution_id, channel_id, location_id, display_id, method_id"
HOUR_EXPR = "date_trunc('hour', served_ts)"
KNOWN_SERIES_FILTER = "year(served_date) > 2014"
COUNTABLE_EVENT_FILTER = "served_id IS NOT NULL AND served_ts IS NOT NULL"
TAGS_LITERAL = """'{"target_type":"counter"}'"""
LOAD_NUMBER_SQL = "CASE WHEN updated_ts >= '2024-01-21' THEN 3 WHEN updated_ts >= '2024-01-11' THEN 2 ELSE 1 END"


def between(start: str, end: str, column: str = "served_ts") -> str:
    """Build a predicate for the half-open time range ``[start, end)``."""
    return f"({column} >= TIMESTAMP '{start}' AND {column} < TIMESTAMP '{end}')"


JANUARY_FILTER = between("2024-01-01", "2024-01-31")


def seen_at(as_of: str) -> str:
    """Build a predicate for rows loaded by ``as_of``, including rows with a null load time."""
    return f"(updated_ts IS NULL OR updated_ts <= TIMESTAMP '{as_of}')"


def null_safe_join_condition(columns: str, left: str, right: str) -> str:
    """Build a null-safe equality condition on the comma-separated join keys."""
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}"
        for column in columns.split(", ")
    )


def name(**label_exprs: str) -> str:
    """Build a metric name expression from labels and their SQL value expressions."""
    escape_template = "coalesce(replace(replace(replace(({})::VARCHAR, '%', '%25'), '.', '%2E'), '=', '%3D'), 'None')"
    return " || '.' || ".join(
        f"'{label}=' || {escape_template.format(expr)}"
        for label, expr in label_exprs.items()
    )


STANDARD_METRIC_NAME_SQL = name(
    ver="1",
    InstitutionID="institution_id",
    ChannelID="channel_id",
    LocationID="location_id",
    DisplayID="display_id",
    MarkServedMethodID="method_id",
    what="'offerserved_counts_per_hour'",
)


def dense_counts_sql(
    window_filter: str = JANUARY_FILTER,
    load_filter: str = "true",
    series: str = SERIES_COLUMNS_SQL,
) -> str:
    """Build a query for zero-filled counts of rows matching ``load_filter``: ``hour``, series columns and ``value``."""
    return f"""
    SELECT hours.hour, known.*, coalesce(counts.n, 0) AS value
    FROM (SELECT DISTINCT {HOUR_EXPR} AS hour FROM offers_served WHERE {window_filter} AND {load_filter}) hours
    JOIN (SELECT DISTINCT {series} FROM offers_served WHERE {KNOWN_SERIES_FILTER} AND {load_filter}) known ON true
    LEFT JOIN (
        SELECT {HOUR_EXPR} AS hour, {series}, count(served_id) AS n
        FROM offers_served WHERE {window_filter} AND {load_filter} GROUP BY ALL
    ) counts ON counts.hour = hours.hour AND {null_safe_join_condition(series, "counts", "known")}
    """


def points(window_filter: str = JANUARY_FILTER, load_filter: str = "true") -> str:
    """Build a query that returns zero-filled counts as ``name``, ``timestamp`` and ``value``."""
    return f"SELECT {STANDARD_METRIC_NAME_SQL} AS name, epoch(hour)::BIGINT AS timestamp, value FROM ({dense_counts_sql(window_filter, load_filter)})"


def point_json(tags: str = TAGS_LITERAL) -> str:
    """Build an expression that serializes a row of ``points`` to JSON."""
    return f"""printf('{{"name":"%s","timestamp":%d,"value":%d,"tags":%s}}', name, timestamp, value, {tags})"""


def body(json_expr: str, order_by: str) -> str:
    """Build an expression that aggregates a batch's JSON points into a request body."""
    return f"'[' || string_agg({json_expr}, ',' || chr(10) ORDER BY {order_by}) || chr(10) || ']'"


def strict_cast(expr: str, type_name: str) -> str:
    """Build a cast from string to ``BIGINT``, ``DATE`` or ``TIMESTAMP`` that returns null for malformed input."""
    date_pattern = r"([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d"
    patterns = {
        "BIGINT": r"[+-]?\d+",
        "DATE": date_pattern,
        "TIMESTAMP": date_pattern + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    }
    return f"CASE WHEN regexp_full_match({expr}, '{patterns[type_name]}') THEN try_cast({expr} AS {type_name}) END"


def is_json_object(expr: str) -> str:
    """Build a predicate that checks whether ``expr`` is a single, strictly valid JSON object.

    DuckDB's ``json_valid`` is not enough, as it also accepts trailing commas, NaN and Infinity.
    """
    outside_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({outside_strings}, '(?i),\s*[}}\]]|nan|inf')"
    )
    return f"CASE WHEN json_valid({expr}) THEN json_type({expr}) = 'OBJECT' AND NOT {has_nonstandard_syntax} ELSE false END"
