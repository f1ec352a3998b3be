"""Parser for event text exports: one event per line, with unquoted, comma-separated fields. Empty fields are null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricroll.functions.parsing import TEXT_PATTERNS, matches
from metricroll.schema import EVENT_SCHEMA

OK = "ok"
HEADER = "header"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
BAD_STATUSES = (BAD_SHAPE, BAD_VALUE)


def parse_event_lines(
    lines_df: DataFrame, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Parse ``line``, adding ``status`` and the typed columns of ``schema``. Malformed lines never raise an error.

    The status is the first match among ``header``, ``bad_shape`` (wrong number of fields), ``bad_value`` (a field is
    malformed or out of range) and ``ok``. The typed columns are null unless the status is ``ok``.
    """
    types = {field.name: field.dataType.simpleString() for field in schema}
    # Validate the format of all fields with a single regex match per line.
    line_pattern = ",".join(
        f" *+(?:{TEXT_PATTERNS[type_name]} *+)?" for type_name in types.values()
    )
    fields = F.col("_fields")
    well_formed = F.col("_well_formed")
    raw_values = {
        name: F.expr(f"nullif(trim(get(_fields, {index})), '')")
        for index, name in enumerate(types)
    }
    out_of_range = F.greatest(
        F.lit(False),
        *(F.isnull(name) & raw.isNotNull() for name, raw in raw_values.items()),
    )
    status = (
        F.when(raw_values[schema.names[0]] == schema.names[0], HEADER)
        .when(~F.size(fields).eqNullSafe(len(types)), BAD_SHAPE)
        .when(~well_formed | out_of_range, BAD_VALUE)
        .otherwise(OK)
    )
    is_ok = F.col("status") == OK
    return (
        # The explode blocks predicate pushdown, which would otherwise repeat the split for every field.
        lines_df.withColumn(
            "_fields", F.explode(F.array(F.split("line", ",", len(types) + 1)))
        )
        .withColumn("_well_formed", matches(F.col("line"), line_pattern))
        .withColumns(
            {
                name: F.when(well_formed, raw).try_cast(types[name])
                for name, raw in raw_values.items()
            }
        )
        .withColumn("status", status)
        .select(
            *lines_df.columns,
            "status",
            *(F.when(is_ok, F.col(name)).alias(name) for name in types),
        )
    )
