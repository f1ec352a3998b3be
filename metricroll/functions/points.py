"""Serialization and parsing for the wire format: metric names, JSON points and request bodies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricroll.spec import INTEGER_TYPES, MetricSpec

POINT_TYPE = "struct<name string, timestamp bigint, value bigint, tags string>"

# Null placeholder and escapes for characters reserved in a name's label=value pairs. "%" must be escaped first.
NULL_TEXT = "None"
NAME_ESCAPES = {"%": "%25", ".": "%2E", "=": "%3D"}

# Names from writers that did not escape values may contain extra dots, so a dot only starts a new pair if an equals
# sign follows before the next dot.
_LABEL_PATTERN = r"(?:\A|\.)([^.=]*+)="


def escaped(value: Column) -> Column:
    """Cast a value to string and percent-encode the characters reserved in metric names."""
    text = value.cast("string")
    for character, escape in NAME_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def name_from_pairs(pairs: Iterable[tuple[str, Column]]) -> Column:
    """Build a metric name from dot-separated ``label=value`` pairs."""
    parts = []
    for label, value in pairs:
        parts += [
            F.lit(f".{label}=" if parts else f"{label}="),
            F.coalesce(value, F.lit(NULL_TEXT)),
        ]
    return F.concat(*parts)


def metric_name(spec: MetricSpec, schema: StructType) -> Column:
    """Build the series name for a table with the given schema: version, dimensions in order, then measure."""

    def format_value(column: str) -> Column:
        is_integer = schema[column].dataType.simpleString() in INTEGER_TYPES
        return F.col(column).cast("string") if is_integer else escaped(F.col(column))

    def optional_pair(label: str, value: str | None) -> list[tuple[str, Column]]:
        return (
            []
            if value is None
            else [(label, F.lit(value.translate(str.maketrans(NAME_ESCAPES))))]
        )

    dimensions = [
        (dimension.label, format_value(dimension.column))
        for dimension in spec.dimensions
    ]
    return name_from_pairs(
        [
            *optional_pair("ver", spec.ver),
            *dimensions,
            *optional_pair("what", spec.what),
        ]
    )


def name_labels(name: Column) -> Column:
    """Extract the labels from a metric name, in order."""
    return F.regexp_extract_all(name, F.lit(_LABEL_PATTERN), 1)


def name_values(name: Column) -> Column:
    """Extract the value for each of ``name_labels``, without unescaping. Text before the first label is dropped."""
    parts = F.split(name, _LABEL_PATTERN)
    return F.transform(
        F.filter(parts, lambda _, i: i > 0),
        lambda part: F.when(part != NULL_TEXT, part),
    )


def composite_key(*parts: Column) -> Column:
    """Concatenate the parts as strings separated by ``+``. The result is null if any part is null."""
    first, *rest = (part.cast("string") for part in parts)
    return F.concat(first, *(expr for part in rest for expr in (F.lit("+"), part)))


def name_field(name: Column) -> Column:
    """Build a JSON point's prefix through its name. This is the expensive part, and it is constant per series."""
    return F.btrim(F.to_json(F.struct(name.alias("name"))), F.lit("}"))


def time_field(timestamp: Column) -> Column:
    """Build the JSON fragment between a point's name and value. It is the same for every series in an hour."""
    return F.concat(
        F.lit(',"timestamp":'), timestamp.cast("string"), F.lit(',"value":')
    )


def build_point_json(
    name_json: Column | str, time_json: Column | str, value: Column, tags: Column | str
) -> Column:
    """Assemble a JSON point from its ``name_field``, ``time_field``, value and JSON-encoded tags."""
    suffix = (
        F.lit(f',"tags":{tags}}}')
        if isinstance(tags, str)
        else F.concat(F.lit(',"tags":'), tags, F.lit("}"))
    )
    return F.concat(name_json, time_json, value.cast("string"), suffix)


def metric_point_json(tags: Column | str) -> Column:
    """Serialize a row's ``name``, ``timestamp`` and ``value`` as a JSON point."""
    return build_point_json(
        name_field(F.col("name")), time_field(F.col("timestamp")), F.col("value"), tags
    )


def batch_body_json(json_points: Column) -> Column:
    """Combine serialized points into a JSON array request body, one point per line."""
    return F.concat(F.lit("["), F.concat_ws(",\n", json_points), F.lit("\n]"))
