import random
from datetime import datetime

import pytest

from metricroll.cluster import create_small_df
from metricroll.sources.text_times import counts_by_source, ingest_text_timestamps
from metricroll.spec import Dimension, MetricSpec
from tests.helpers import ts, collect_sorted

FORMATS = [
    "%Y-%m-%d %H:%M:%S.%f",
    "%d-%b-%y %I:%M:%S %p",
    "%Y%jT%H%M",
    "%a %d %B %Y, %H.%M.%S",
    "%m/%d/%Y (%I) 100%%",
    "%c",
    "%Y week %U, %A",
    "%Y-%W-%w",
]


def strptime_or_none(text, timestamp_format):
    try:
        return datetime.strptime(text, timestamp_format)
    except ValueError:
        return None


def test_unparseable_rows_are_quarantined_with_source_and_raw_text(spark, tmp_path):
    spec = MetricSpec((Dimension("Kind", "kind"),), counted_column=None)
    raw_timestamps = [
        (1, "13/01/70"),
        (2, "13/01/70"),
        (2, None),
        (3, "1970366"),
        (4, "13/01/70"),
    ]
    rows = [
        {"source_no": source_no, "served_ts": text, "kind": "a"}
        for source_no, text in raw_timestamps
    ]
    events_df = create_small_df(
        spark, rows, "source_no int, served_ts string, kind string"
    )
    ingested = ingest_text_timestamps(
        events_df, spec, {1: "%d/%m/%y", 2: "%D", 3: "%Y%j"}, str(tmp_path)
    )
    assert set(collect_sorted(ingested.quarantine, "source_no", "time_text")) == set(
        raw_timestamps[1:]
    )
    counts = collect_sorted(
        counts_by_source(ingested, spec), "source_no", "timestamp", "value"
    )
    assert counts == [(1, 12 * 86400, 1), (2, None, 2), (3, None, 1), (4, None, 1)]
