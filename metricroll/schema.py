"""Input table schemas and validation of required columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

SERIES_KEY = ("institution_id", "channel_id", "location_id", "display_id", "method_id")
QUEUE_KEY = ("site_id", "run_no")
QUEUE_BATCH_KEY = (*QUEUE_KEY, "batch_no")

EVENT_SCHEMA = (
    StructType()
    .add("served_id", LongType())
    .add("served_ts", TimestampNTZType())
    .add("served_date", DateType())
    .add("institution_id", LongType())
    .add("channel_id", LongType())
    .add("location_id", LongType())
    .add("display_id", LongType())
    .add("method_id", LongType())
    .add("source_channel_id", LongType())
    .add("source_location_id", LongType())
    .add("source_display_id", LongType())
    .add("source_method_id", LongType())
    .add("transaction_id", LongType())
    .add("source_transaction_id", LongType())
    .add("offer_id", LongType())
    .add("updated_ts", TimestampNTZType())
)

LINE_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line", StringType())
)

POST_SCHEMA = (
    StructType()
    .add("site_id", LongType())
    .add("run_no", LongType())
    .add("batch_no", LongType())
    .add("posted_ts", TimestampNTZType())
    .add("status", IntegerType())
    .add("body_length", LongType())
)


class SchemaError(ValueError):
    """Raised when a required source column is missing or has an unsupported type."""


def require_columns(
    schema: StructType, expected_types: Mapping[str, Collection[str]]
) -> None:
    """Raise ``SchemaError`` unless every required column exists with one of its allowed types, such as ``bigint``."""
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {' or '.join(allowed_types)}"
        for name, allowed_types in expected_types.items()
        if actual_types.get(name, "").partition("(")[0] not in allowed_types
    ]
    if errors:
        raise SchemaError("; ".join(errors))
