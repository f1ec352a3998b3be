"""Metric definitions: what each metric counts and how its points are named."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql.types import StructType

from metricroll.schema import require_columns

TIME_TYPES = ("timestamp_ntz", "timestamp")
INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint")
KEY_TYPES = (*INTEGER_TYPES, "decimal", "string", "boolean", "date")

# Columns that the rollup and the batcher add alongside the dimensions.
RESERVED_COLUMNS = frozenset(
    "hour value is_known slot cells name name_field timestamp shard rank n_series position".split()
)


@dataclass(frozen=True)
class Dimension:
    """A series key column and its label in point names."""

    label: str
    column: str


@dataclass(frozen=True)
class MetricSpec:
    """The definition of an hourly count over an event table.

    Attributes:
        dimensions: in the order used in point names. Each combination of values, including nulls, is a series.
        what, ver: measure name and version, placed last and first in point names. Each is omitted if ``None``.
        tags: a JSON object string, attached verbatim to every point.
        time_column: the event time, which determines the hour bucket.
        counted_column: rows where it is null are not counted. ``None`` counts every row.
        pre_counted: the counted column holds pre-aggregated event counts, so it is summed.
        date_column, known_since: a series is zero-filled once it has a row dated ``known_since`` or later.
        day_column: an optional date partition column, used to prune partitions outside a window. It must be derived
            from the time column; a separately stored date that may disagree with it is not safe to use.
        load_column: the load timestamp. If the table has it, series discovery scans only newly loaded rows.
        zero_fill: if false, only observed counts are sent, which suits high-cardinality dimensions.
        time_zone: the source's time zone, used to convert hours to Unix seconds.
    """

    dimensions: tuple[Dimension, ...]
    what: str | None = None
    ver: str | None = None
    tags: str = "{}"
    time_column: str = "served_ts"
    counted_column: str | None = "served_id"
    pre_counted: bool = False
    date_column: str = "served_date"
    known_since: date = date(2015, 1, 1)
    day_column: str | None = None
    load_column: str = "updated_ts"
    zero_fill: bool = True
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        if not self.dimensions:
            raise ValueError("a metric needs at least one dimension")
        if conflicts := RESERVED_COLUMNS.intersection(
            column.lower() for column in self.series
        ):
            raise ValueError(
                f"rename these columns before using them as dimensions: {', '.join(sorted(conflicts))}"
            )
        if not is_json_object(self.tags):
            raise ValueError("tags is not a JSON object")

    @property
    def series(self) -> tuple[str, ...]:
        """The dimension columns, deduplicated in case a column has multiple labels."""
        return tuple(dict.fromkeys(dimension.column for dimension in self.dimensions))

    @property
    def clock_may_skip(self) -> bool:
        """Whether the time zone is region-based rather than a fixed offset, and so may have DST gaps."""
        return not re.fullmatch(r"UTC|[+-][0-9:]+", self.time_zone)

    def split_by(self, column: str) -> MetricSpec:
        """Return a copy of this spec with ``column`` added as a dimension."""
        return replace(self, dimensions=(*self.dimensions, Dimension(column, column)))

    def check_source(self, schema: StructType) -> None:
        """Raise ``SchemaError`` if the source schema is incompatible with the metric."""
        required_types = {
            self.date_column: ("date", *TIME_TYPES),
            self.time_column: TIME_TYPES,
        }
        required_types |= dict.fromkeys(self.series, KEY_TYPES)
        if self.day_column is not None:
            required_types[self.day_column] = ("date",)
        if self.counted_column is not None:
            countable_types = (
                INTEGER_TYPES
                if self.pre_counted
                else (*KEY_TYPES, *TIME_TYPES, "double", "float", "binary")
            )
            required_types.setdefault(self.counted_column, countable_types)
        require_columns(schema, required_types)


def is_json_object(text: str | None) -> bool:
    """Return whether ``text`` is exactly one JSON object, without ``NaN`` or ``Infinity``."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text or "", parse_constant=reject_constant), dict)
    except (ValueError, RecursionError):
        return False


# The labels, measure name and tags that receivers use to identify the offer metrics.
LABELS = {
    "institution_id": "InstitutionID",
    "offer_id": "OfferID",
    "channel_id": "ChannelID",
    "location_id": "LocationID",
    "display_id": "DisplayID",
    "method_id": "MarkServedMethodID",
    "source_channel_id": "SourceChannelID",
    "source_location_id": "SourceLocationID",
    "source_display_id": "SourceDisplayID",
    "source_method_id": "SourceMarkServedMethodID",
    "placement_flag": "Trxn_Placement_Flag",
    "source_placement_flag": "SourceTrxn_Placement_Flag",
}
MEASURE = "offerserved_counts_per_hour"
COUNTER_TAGS = '{"target_type":"counter"}'


def labelled_dimensions(*columns: str) -> tuple[Dimension, ...]:
    """Build dimensions from offer event columns using their standard labels."""
    return tuple(Dimension(LABELS[column], column) for column in columns)


STANDARD_METRIC = MetricSpec(
    labelled_dimensions(
        "institution_id", "channel_id", "location_id", "display_id", "method_id"
    ),
    what=MEASURE,
    ver="1",
    tags=COUNTER_TAGS,
)

SHORT_METRIC = MetricSpec(
    labelled_dimensions("institution_id", "location_id", "display_id", "method_id")
)

OFFER_METRIC = MetricSpec(
    labelled_dimensions(
        "institution_id",
        "offer_id",
        "source_channel_id",
        "location_id",
        "source_display_id",
        "display_id",
        "method_id",
        "source_method_id",
    ),
    what=MEASURE,
    ver="1",
    tags=COUNTER_TAGS,
    counted_column=None,
    zero_fill=False,
)

# The two placement flag columns are added by operators.counts.with_placement_flags.
WIDE_METRIC = replace(
    OFFER_METRIC,
    dimensions=labelled_dimensions(
        "institution_id",
        "source_channel_id",
        "channel_id",
        "source_location_id",
        "location_id",
        "source_display_id",
        "display_id",
        "placement_flag",
        "source_placement_flag",
        "method_id",
        "source_method_id",
    ),
)

LAYOUTS = {
    "short": SHORT_METRIC,
    "standard": STANDARD_METRIC,
    "wide": WIDE_METRIC,
    "offer": OFFER_METRIC,
}
