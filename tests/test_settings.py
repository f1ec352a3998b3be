"""Tests for settings files and the CLI. All hosts, tokens and passwords are dummy values."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metricroll.cli import main
from metricroll.sinks.tables import Table
from tests.helpers import ts, event, make_events_df

SECRET = "made-up-secret"
RUN_TIME = ts("2024-01-20 11:05")
WINDOW_ARGS = ["--start", "2024-01-15", "--end", "2024-01-16"]

SETTINGS_TEMPLATE = """
[job]
state_dir = {folder}/state
lag_hours = 48

[metric]
what = serves
ver = 2
tags = {{"unit": "100%"}}
dimensions = Bank:institution_id, Channel:channel_id
time_zone = -05:00

[receiver]
url = https://metrics.invalid/points?token={secret}

[sender]
backoff_seconds = 0

[table]
path = {folder}/events
timestamp_format = %Y-%m-%d %H:%M:%S
"""


@pytest.fixture
def write_settings(spark, tmp_path):
    events = make_events_df(
        spark, [event("2024-01-15 10:30", 7), event("2024-01-15 12:30", 8)]
    )
    events.withColumn("served_ts", F.col("served_ts").cast("string")).write.parquet(
        f"{tmp_path}/events"
    )

    def write(old="", new=""):
        path = tmp_path / "job.ini"
        path.write_text(
            SETTINGS_TEMPLATE.replace(old, new).format(folder=tmp_path, secret=SECRET)
        )
        return str(path)

    return write


def test_preview_export_and_replay_do_not_write_job_state(
    spark, tmp_path, write_settings, capsys
):
    path = write_settings()
    assert main(["preview", path, *WINDOW_ARGS, "--limit", "3"]) == 0
    assert capsys.readouterr().out.count("2024-01-15") == 3
    assert main(["preview", path, *WINDOW_ARGS, "--limit", "ALL"]) == 0
    assert capsys.readouterr().out.count("2024-01-15") == 4
    assert main(["export", path, *WINDOW_ARGS, "--target", f"{tmp_path}/csv"]) == 0
    assert list(Path(capsys.readouterr().out.strip()).glob("*.csv"))
    assert (
        main(
            [
                "replay",
                path,
                *WINDOW_ARGS,
                "--target",
                f"{tmp_path}/points",
                "--as-of",
                str(RUN_TIME),
            ]
        )
        == 0
    )
    assert Table(spark, f"{tmp_path}/points").read().count() == 4
    assert not (tmp_path / "state").exists()


def test_invalid_input_returns_exit_code_2(tmp_path, write_settings):
    assert main(["run", f"{tmp_path}/missing.ini"]) == 2
    assert main(["set-pointer", write_settings(), "2024-01-15 10:59"]) == 2
    assert (
        main(
            [
                "preview",
                write_settings(),
                "--start",
                "2024-01-16",
                "--end",
                "2024-01-15",
            ]
        )
        == 2
    )
