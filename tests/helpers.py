"""Test data builders, fake receivers, and helpers for comparing results with DuckDB."""

import json
import sys
import time
import uuid
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark import cloudpickle

from metricroll.cluster import create_small_df
from metricroll.schema import EVENT_SCHEMA, SERIES_KEY
from metricroll.sinks.sender import Sender
from metricroll.sinks.transports import Response, Transport

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ts(text):
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def event(served_ts, institution_id=1, **columns):
    """Build an event row; ``served_date`` is derived from ``served_ts`` unless overridden."""
    event_time = ts(served_ts) if isinstance(served_ts, str) else served_ts
    row = {
        "served_id": 1,
        "served_ts": event_time,
        "served_date": event_time and event_time.date(),
        **dict.fromkeys(SERIES_KEY, 1),
    }
    return {**row, "institution_id": institution_id, **columns}


def make_events_df(spark, rows):
    return create_small_df(spark, rows, EVENT_SCHEMA)


def collect_sorted(df, *columns):
    """Collect the rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has exactly the columns, types and rows of the SQL result, including duplicates."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")

        def get_schema(table):
            return [
                column[:2]
                for column in connection.execute(f"DESCRIBE {table}").fetchall()
            ]

        def find_extra_rows(left, right):
            return connection.execute(
                f"FROM {left} EXCEPT ALL FROM {right} LIMIT 3"
            ).fetchall()

        assert get_schema("actual") == get_schema("expected"), (
            get_schema("actual"),
            get_schema("expected"),
        )
        differences = {
            "unexpected": find_extra_rows("actual", "expected"),
            "missing": find_extra_rows("expected", "actual"),
        }
        assert not any(differences.values()), differences


class RecordingReceiver(Transport):
    """Fake transport that writes each request to a file, so tests can check what was sent and in which order."""

    def __init__(self, folder, status_fn=lambda request: 200):
        self.folder = Path(folder)
        self.folder.mkdir(exist_ok=True)
        self.status_of = status_fn

    def post(self, request):
        status = self.status_of(request)
        entry = {
            **request.batch,
            "key": request.key,
            "body": request.body.decode(),
            "status": status,
        }
        (self.folder / f"{time.time_ns()}-{uuid.uuid4().hex}").write_text(
            json.dumps(entry, default=str)
        )
        return Response(status)

    def sender(self, **options):
        return Sender(self, backoff_seconds=0, **options)

    def requests(self):
        return [json.loads(path.read_text()) for path in sorted(self.folder.iterdir())]

    def points(self):
        """Return the accepted data points in arrival order."""
        accepted = [request for request in self.requests() if request["status"] == 200]
        return [point for request in accepted for point in json.loads(request["body"])]


def assert_series_hours_increase(points):
    """Assert that timestamps are strictly increasing within each series."""
    latest_by_series = {}
    for point in points:
        assert point["timestamp"] > latest_by_series.get(
            point["name"], float("-inf")
        ), point
        latest_by_series[point["name"]] = point["timestamp"]
