import json
import math
import re
from datetime import UTC, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from metricroll.cli import main
from metricroll.plans.ingest import LineIngest
from metricroll.plans.recovery import (
    store_compacted_queues,
    store_decoded_points,
    store_staged_points,
)
from metricroll.queries import storage
from metricroll.queries.common import JANUARY
from metricroll.queries.runs import FIRST_CLOCK
from metricroll.schema import EVENT_SCHEMA
from metricroll.sinks.tables import Table
from metricroll.sources.staged_rows import STANDARD_LABELS
from metricroll.sources.tables import read_table
from metricroll.sources.text_files import read_lines
from tests import odd_tables
from tests.helpers import ts, collect_sorted

VALID_LINE_TEMPLATE = "{},2024-01-05 10:00:00,2024-01-05" + ",1" * 12 + ","


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "256")
    files = {
        "a b.csv": ["" if n % 7 == 0 else f"line {n}" for n in range(500)],
        "c.csv": ["x" * 999, "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert collect_sorted(read_lines(spark, str(tmp_path))) == expected


def test_incremental_ingest_loads_each_file_exactly_once(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "table")
    input_dir.mkdir()
    # The last two lines are intentionally malformed.
    lines = [
        ",".join(EVENT_SCHEMA.names),
        VALID_LINE_TEMPLATE.format(1),
        "7,cut",
        VALID_LINE_TEMPLATE.format("x"),
    ]
    (input_dir / "1.csv").write_text("\n".join(lines))
    assert main(["ingest", str(input_dir), "--target", target]) == 0

    (input_dir / "2 [50%+].csv").write_text(VALID_LINE_TEMPLATE.format(2))
    original_append = Table.append

    def interrupt_lines_append(table, df, **kwargs):
        if "status" in df.columns:
            raise KeyboardInterrupt
        original_append(table, df, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append", interrupt_lines_append)
        LineIngest(spark, target).load_folder(str(input_dir))

    ingest = LineIngest(spark, target)
    ingest.load_folder(str(input_dir))
    ingest.load_folder(str(input_dir))
    ingest.load(read_lines(spark, str(input_dir)))
    assert ingest.events().schema == EVENT_SCHEMA
    assert collect_sorted(ingest.events(), "served_id") == [(1,), (2,)]
    assert collect_sorted(ingest.quarantine()) == [
        ("1.csv", 3, lines[2], "bad_shape"),
        ("1.csv", 4, lines[3], "bad_value"),
    ]


def expected_point(row):
    """Compute the expected point or quarantine reason for a positional edge-case row in plain Python."""
    time_zones = {
        1: "Europe/Berlin",
        2: "America/New_York",
        3: "Asia/Kolkata",
        4: "UTC",
        5: "America/New_York",
        15: "UTC",
    }
    cells = row["cells"]
    if row["spec_id"] not in time_zones:
        return "spec"
    if cells is None or len(cells) != 7:
        return "shape"
    fraction_pattern = r"\.\d{1,6}" if row["spec_id"] == 2 else ""
    try:
        timestamp_pattern = (
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d" + fraction_pattern
        )
        local_time = datetime.fromisoformat(
            re.fullmatch(timestamp_pattern, cells[0])[0]
        )
    except (TypeError, ValueError):
        return "time"
    if (
        not re.fullmatch(" *[+-]?[0-9]+ *", cells[6] or "")
        or not -(2**63) <= int(cells[6]) < 2**63
    ):
        return "count"
    label_pairs = zip(["ver", *STANDARD_LABELS, "what"], ["1=%", *cells[1:6], "w.x"])
    escapes = str.maketrans({"%": "%25", ".": "%2E", "=": "%3D"})
    return {
        "name": ".".join(
            f"{label}={str(value).translate(escapes)}" for label, value in label_pairs
        ),
        "timestamp": math.floor(
            local_time.replace(tzinfo=ZoneInfo(time_zones[row["spec_id"]]))
            .astimezone(UTC)
            .timestamp()
        ),
        "value": int(cells[6]),
        "tags": {"a": {"b": ["ü"]}},
    }


def test_positional_rows_are_converted_to_json_points_or_quarantined(
    spark, odd_dir, tmp_path
):
    rows = odd_tables.tables()["staged_rows"]
    specs = read_table(spark, odd_dir, "metric_specs")
    stored = store_staged_points(
        read_table(spark, odd_dir, "staged_rows"), specs, str(tmp_path)
    )
    valid_rows = stored.good.collect()
    quarantined_rows = stored.quarantine.collect()
    actual = {row.row_id: json.loads(row.point_json) for row in valid_rows} | {
        row.row_id: row.problem for row in quarantined_rows
    }
    assert actual == {row["row_id"]: expected_point(row) for row in rows}
    summary_df = storage.staged_rows_to_points(spark, odd_dir)
    assert collect_sorted(summary_df) == collect_sorted(stored.all, *summary_df.columns)
    for row in valid_rows:
        assert [row.name, row.timestamp, row.value, json.loads(row.tags)] == list(
            actual[row.row_id].values()
        )
    for row in quarantined_rows:
        assert row.cells == rows[row.row_id]["cells"] and {
            row.name,
            row.timestamp,
            row.value,
            row.tags,
        } == {None}


def test_quarantine_and_queue_compaction_preserve_payloads(spark, odd_dir, tmp_path):
    queued_df = read_table(spark, odd_dir, "queued_points")
    decoded = store_decoded_points(queued_df, f"{tmp_path}/decoded")
    compacted_df, quarantine_df = store_compacted_queues(
        queued_df, f"{tmp_path}/merged"
    )
    assert collect_sorted(quarantine_df) == collect_sorted(
        decoded.quarantine, *queued_df.columns
    )
    assert queued_df.exceptAll(quarantine_df).count() == decoded.good.count() > 0
    assert set(collect_sorted(compacted_df, "site_id", "run_no", "payload")) <= set(
        collect_sorted(queued_df, "site_id", "run_no", "payload")
    )
    assert all(
        json.loads(row.payload)["value"] == row.value for row in compacted_df.collect()
    )
