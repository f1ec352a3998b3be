"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from metricroll.schema import EVENT_SCHEMA, SERIES_KEY

MICROSECOND = timedelta(microseconds=1)
JANUARY_START = datetime(2024, 1, 1)
INT64_MAX = 2**63 - 1

# Timestamps on the window, load and clock boundaries used by the jobs.
BOUNDARY_TIMESTAMPS = [
    datetime(1969, 12, 31, 23),
    datetime(1970, 1, 1),
    datetime(2015, 1, 1),
    datetime(2023, 3, 12, 2),
    *(datetime(2024, 1, day) for day in (1, 8, 11, 21, 24, 31)),
    *(datetime(2024, 1, day, 11) for day in (1, 6, 11, 16, 17, 20, 25, 30)),
    *(datetime(2024, 1, day, 11, 5) for day in (10, 20, 21, 29)),
    *(datetime(2024, 1, day, 10, 59, 7) for day in (1, 30)),
]

TIME_TEXTS = [
    "2024-01-05 10:00:00",
    "2024-01-05 10:00:00.5",
    "2024-01-05 10:59:59.999999",
    "2024-02-29 00:00:00",
    "2023-03-12 02:30:00",
    "2023-03-12 02:30:00.25",
    "2023-11-05 01:30:00.000000",
    "2023-10-29 02:00:00",
    "1969-12-31 23:59:59.5",
    "2023-02-29 00:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-01-05T10:00:00",
    "2024-01-05 10:00:00.",
    "2024-01-05 10:00:00.1234567",
    "2024-01-05 10:00:00\n",
    "2024-01-05 10:00:00Z",
    " 2024-01-05 10:00:00",
    "2024-1-5 10:00:00",
    "0000-01-01 00:00:00",
    "2024-01-05",
    "",
]

INTEGER_TEXTS = [
    "7",
    "+7",
    "-7",
    "007",
    " 7 ",
    "7\t",
    "7\n",
    "7 7",
    "7.0",
    "7e0",
    "٧",
    "-",
    "",
    "0" * 30 + "7",
]
INTEGER_TEXTS += [str(INT64_MAX), str(INT64_MAX + 1), str(-INT64_MAX - 1), '"7"']

NAMES = [
    "a=1.b=2",
    "a=1.b=2 ",
    "A=1.b=2",
    "x.y.a=1.5.b=None.c==.=d..",
    "",
    "plain",
    "é=😀",
    "￿=1",
    'q="\\\n',
]

PAYLOADS = [
    '{"name":"n","timestamp":1,"value":2}',
    ' \n{ "value" : -0, "x" : [1.5e3, {"value": 1, "value": 2}], "timestamp" : -1, "\\u006eame" : "\\u006e" }\t',
    f'{{"name":"n","timestamp":{INT64_MAX},"value":{INT64_MAX}}}',
    f'{{"name":"n","timestamp":1,"value":{-INT64_MAX - 1}}}',
    f'{{"name":"n","timestamp":1,"value":{INT64_MAX + 1}}}',
    *(
        f'{{"name":"n","timestamp":1,"value":{value}}}'
        for value in ("2.0", "2e0", '"2"', "null", "true", "02", "[2]")
    ),
    *(
        f'{{"name":{name},"timestamp":1,"value":2}}'
        for name in ("5", "null", "{}", "'n'", '"\\x"', '"\t"')
    ),
    *(
        f'{{"name":"n","timestamp":1,"value":2,"tags":{tags}}}'
        for tags in ("NaN", "{a:1}", "[1,]", '"\t"', "")
    ),
    *(
        '{"name":"n","timestamp":1,"value":2}' + suffix
        for suffix in (" x", "}", "]", ",", "{}", ",{}", ',{"_seal":0}]}')
    ),
    '{"name":"n","timestamp":1,"value":2,}',
    '{"Name":"n","timestamp":1,"value":2}',
    '[{"name":"n","timestamp":1,"value":2}]',
    '{"name":"n","timestamp":1,"value":2',
    "null",
    "",
]


def _maybe_null(rng, value, null_rate=0.06):
    return None if rng.random() < null_rate else value


def _random_timestamp(rng):
    if rng.random() < 0.3:
        return rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice([-1, 0, 0, 1]) * MICROSECOND
    return JANUARY_START + timedelta(
        hours=rng.randrange(-200, 800, 3), minutes=rng.choice([0, 0, 5, 30, 59])
    )


def _make_offers(rng):
    series_keys = [
        [_maybe_null(rng, rng.choice([-1, 2, 10]), 0.15) for _ in SERIES_KEY]
        for _ in range(14)
    ] + [[None] * 5]
    rows = []
    for _ in range(1500):
        served_ts = _random_timestamp(rng)
        load_ts = served_ts.replace(minute=0, second=0, microsecond=0) + timedelta(
            hours=rng.choice([-2, 1, 25, 97, 146])
        )
        row = {
            name: _maybe_null(rng, rng.choice([0, 1, 2])) for name in EVENT_SCHEMA.names
        }
        row |= zip(
            SERIES_KEY,
            series_keys[0] if rng.random() < 0.33 else rng.choice(series_keys),
        )
        row["served_id"] = _maybe_null(
            rng,
            rng.choice([INT64_MAX, rng.randrange(-300, 300) << 27, rng.randrange(300)]),
        )
        row["served_ts"] = _maybe_null(rng, served_ts)
        row["served_date"] = _maybe_null(
            rng, served_ts.date() + timedelta(days=rng.choice([0] * 8 + [-1, 1]))
        )
        row["updated_ts"] = _maybe_null(
            rng, rng.choice([load_ts, load_ts + MICROSECOND, _random_timestamp(rng)])
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    row_without_updated_ts = {"served_id": 5, "served_ts": datetime(2024, 1, 13, 2, 10)}
    return rows + [
        {**row_without_updated_ts, "institution_id": 77},
        {
            **row_without_updated_ts,
            "institution_id": 78,
            "served_date": date(2014, 12, 31),
        },
        {"institution_id": 79, "served_date": date(2015, 1, 1)},
        {},
    ]


def _lines(rng, offers):
    valid_rows = [
        ["" if row.get(name) is None else str(row[name]) for name in EVENT_SCHEMA.names]
        for row in offers[:150]
    ]
    lines = [",".join(fields) for fields in valid_rows]
    for index, values in (
        (0, INTEGER_TEXTS),
        (1, TIME_TEXTS),
        (2, [*TIME_TEXTS, "2023-02-29"]),
        (15, TIME_TEXTS),
    ):
        lines += [
            ",".join([*valid_rows[0][:index], value, *valid_rows[0][index + 1 :]])
            for value in values
        ]
    lines += [
        ",".join(EVENT_SCHEMA.names),
        " served_id ",
        "",
        "," * 15,
        " , " * 15,
        "," * 16,
        lines[0] * 400,
    ]
    return [
        {"file_name": rng.choice("ab"), "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def _make_specs():
    def make_dims(*columns):
        return [
            {"label": f"D{index}", "column_name": column}
            for index, column in enumerate(columns)
        ]

    defaults = {
        "what": "w.x",
        "ver": "1=%",
        "tags": ' {"a": {"b": ["ü"]}}\n',
        "dims": make_dims("institution_id"),
        "lag_hours": "96",
        "timestamp_format": "%Y-%m-%d %H:%M:%S",
    }
    overrides = [
        {
            "lag_hours": "0024",
            "dims": make_dims("channel_id", "offer_id", "channel_id"),
            "time_zone": "Europe/Berlin",
        },
        {
            "lag_hours": "12\n",
            "timestamp_format": "%Y-%m-%d %H:%M:%S.%f",
            "time_zone": "America/New_York",
        },
        {"lag_hours": "9999", "time_zone": "+05:30"},
        {"lag_hours": None, "dims": make_dims("served_id")},
        {"timestamp_format": None, "time_zone": "America/New_York"},
        {"what": None},
        {"tags": "{} {}"},
        {"tags": "[]"},
        {"tags": '{"a":NaN}'},
        {"dims": [], "time_zone": "Outer/Nowhere"},
        {"dims": None, "time_zone": "PST"},
        {"dims": [None], "time_zone": "+25:00"},
        {"dims": make_dims("served_ts"), "time_zone": "utc"},
        {"dims": make_dims("Institution_id"), "time_zone": ""},
        {"dims": [{"label": None, "column_name": "offer_id"}], "lag_hours": "12345"},
    ]
    return [
        {"spec_id": spec_id, **defaults, **override}
        for spec_id, override in enumerate(overrides, 1)
    ]


def _make_staged_rows(rng):
    values = [None, "", "1", "a.b=c", "100%", ' "é" ', "None", "\\"]
    cells = [
        [timestamp, *rng.choices(values, k=5), "3"] for timestamp in [*TIME_TEXTS, None]
    ]
    cells += [[TIME_TEXTS[0], *values[:5], count] for count in [*INTEGER_TEXTS, None]]
    cells += [None, [], cells[0][:6], [*cells[0], "1"]]
    pairs = [(spec_id, row) for spec_id in [None, *range(1, 17)] for row in cells]
    return [
        {"row_id": row_id, "spec_id": spec_id, "cells": row}
        for row_id, (spec_id, row) in enumerate(pairs)
    ]


def _make_runs(rng):
    def make_window_bound(timestamp):
        return _maybe_null(
            rng, rng.choice(TIME_TEXTS) if rng.random() < 0.05 else str(timestamp)
        )

    rows = []
    for site_id, n_runs in ((1, 200), (2, 12), (3, 6), (4, 2), (5, 1)):
        for run_no in rng.sample(range(n_runs + 3), n_runs):
            start = JANUARY_START + timedelta(
                hours=rng.randrange(4 * n_runs), microseconds=rng.choice([0, 0, 0, 1])
            )
            rows.append(
                {
                    "site_id": site_id,
                    "run_no": run_no if site_id < 5 else 123_456_789,
                    "spec_id": _maybe_null(rng, rng.randrange(1, 5)),
                    "window_from": make_window_bound(start),
                    "window_to": make_window_bound(
                        start + timedelta(hours=rng.randrange(-1, 8))
                    ),
                    "n_points": _maybe_null(
                        rng, rng.choice([-1, 0, 1, 1000, 1001, 2000, 2999])
                    ),
                    "dry_run": _maybe_null(rng, site_id == 4 or rng.random() < 0.1),
                    "runtime_seconds": _maybe_null(
                        rng,
                        rng.choice([0.0, -1.0, 2.5, 7.0, float("nan"), float("inf")]),
                    ),
                }
            )
    return [*rows, {"site_id": 9, "run_no": 1, "n_points": 2_100_001, "dry_run": False}]


def _make_queued_points(rng):
    def random_payload():
        if rng.random() < 0.05:
            return rng.choice(PAYLOADS[5:])
        name = NAMES[0] if rng.random() < 0.33 else rng.choice(NAMES)
        point = {
            "name": name,
            "timestamp": rng.randrange(60),
            "value": rng.choice([0, 0, 0, 5]),
        }
        return json.dumps(point, ensure_ascii=rng.random() < 0.5)

    queue_sizes = {(1, 1): 4001, (1, 2): 1000, (2, 1): 2001, (2, 2): 1}
    payloads_by_queue = {
        queue_key: [random_payload() for _ in range(size)]
        for queue_key, size in queue_sizes.items()
    }
    payloads_by_queue |= {(3, 1): PAYLOADS, (3, 2): [""]}
    return [
        {"site_id": site_id, "run_no": run_no, "seq": seq, "payload": payload}
        for (site_id, run_no), payloads in payloads_by_queue.items()
        for seq, payload in zip(
            rng.sample(range(-(2**61), 2**61), len(payloads)), payloads
        )
    ]


def _make_posts(rng):
    batch_keys = [
        (rng.randrange(1, 4), rng.randrange(5), rng.randrange(-1, 5))
        for _ in range(330)
    ]
    rows = [
        {
            **dict(zip(("site_id", "run_no", "batch_no"), batch_key)),
            "posted_ts": JANUARY_START
            + timedelta(days=rng.randrange(3), microseconds=rng.choice([-1, 0])),
            "status": rng.choice([None, 199, 200, 299, 300, 500, 500]),
            "body_length": _maybe_null(rng, rng.randrange(3), 0.3),
        }
        for batch_key in batch_keys + [(2, 1, 1)] * 40
    ]
    large_run = {"site_id": 9, "run_no": 1, "posted_ts": JANUARY_START, "status": 200}
    return (
        rows
        + rows[:30]
        + [
            {**large_run, "batch_no": batch_no}
            for batch_no in [*range(2047), 2049, 2100, 2101, INT64_MAX]
        ]
    )


def _make_events(rng):
    event_types = [None, "", "a", "A", "a ", "a.b=c%", "é", "é"]
    rows = [
        {
            "event_id": n % 50,
            "ts": _maybe_null(rng, _random_timestamp(rng)),
            "event_type": rng.choice(event_types),
        }
        for n in range(150)
    ]
    return [*rows, {"event_id": 1, "ts": datetime(2014, 6, 1), "event_type": "retired"}]


def tables(seed=7):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    offers = _make_offers(rng)
    return {
        "offers_served": offers,
        "served_lines": _lines(rng, offers),
        "metric_specs": _make_specs(),
        "staged_rows": _make_staged_rows(rng),
        "run_log": _make_runs(rng),
        "queued_points": _make_queued_points(rng),
        "post_log": _make_posts(rng),
        "events": _make_events(rng),
    }


def write(folder, rows_by_table, like):
    """Write Parquet tables to ``folder`` using the schemas in the ``like`` directory, and return the output path."""
    for name, rows in rows_by_table.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)
