"""Zero-filled hourly metrics from event tables and streams, delivered incrementally with Spark."""

from metricroll.spec import Dimension, MetricSpec
from metricroll.windows import TimeWindow

__all__ = ["Dimension", "MetricSpec", "TimeWindow"]
__version__ = "0.1.0"
