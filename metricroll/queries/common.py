"""Table readers, date constants and stubs shared by the built-in jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from metricroll.functions.predicates import is_accepted
from metricroll.operators.batching import explode_bodies
from metricroll.operators.dense import DenseGrid, build_event_grid
from metricroll.sinks.sender import Sender
from metricroll.sinks.transports import EchoTransport
from metricroll.sources.tables import read_table
from metricroll.spec import STANDARD_METRIC, MetricSpec
from metricroll.windows import TimeWindow

JANUARY = TimeWindow(datetime(2024, 1, 1), datetime(2024, 1, 31))

# Load-time cutoffs that split the events into three or two incremental loads.
THREE_LOAD_CUTOFFS = (datetime(2024, 1, 11), datetime(2024, 1, 21))
TWO_LOAD_CUTOFFS = (datetime(2024, 1, 20, 11),)

STUB_SENDER = Sender(EchoTransport(), backoff_seconds=0)


def offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table, which has one row per offer served."""
    return read_table(spark, data_dir, "offers_served")


def build_january_grid(
    spark: SparkSession, data_dir: str, spec: MetricSpec = STANDARD_METRIC
) -> DenseGrid:
    """Build the dense grid of January's observed hours crossed with all known series."""
    return build_event_grid(offers(spark, data_dir), spec, JANUARY)


def parse_received_points(receipts: DataFrame) -> DataFrame:
    """Parse the accepted points from the stub receiver's responses."""
    return explode_bodies(receipts.filter(is_accepted()), "answer").drop("slot")
