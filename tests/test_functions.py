import json
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from metricroll.cluster import create_small_df
from metricroll.functions.points import (
    composite_key,
    escaped,
    metric_point_json,
    name_field,
    name_labels,
    name_values,
)
from metricroll.functions.predicates import valid_transaction_flag
from metricroll.functions.times import (
    epoch_seconds,
    format_time,
    hour_bucket,
    hour_ceiling,
    interval_seconds,
)
from metricroll.operators.encoding import decode_points, counts_to_points
from metricroll.spec import SHORT_METRIC, STANDARD_METRIC, Dimension
from tests import odd_tables
from tests.helpers import ts, event, make_events_df

TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"


def apply(spark, column_fn, type_name, values):
    df = create_small_df(spark, [{"x": value} for value in values], f"x {type_name}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_functions_ignore_session_time_zone(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    times = [
        ts("2023-03-12 02:30:00.5"),
        ts("1969-12-31 23:59:59.5"),
        ts("2024-01-01 10:00"),
        None,
    ]

    def evaluate(column_fn):
        return apply(spark, column_fn, "timestamp_ntz", times)

    assert evaluate(hour_bucket) == [
        ts("2023-03-12 02:00"),
        ts("1969-12-31 23:00"),
        ts("2024-01-01 10:00"),
        None,
    ]
    assert evaluate(hour_ceiling) == [
        ts("2023-03-12 03:00"),
        ts("1970-01-01"),
        ts("2024-01-01 10:00"),
        None,
    ]
    assert evaluate(epoch_seconds) == [1678588200, -1, 1704103200, None]
    assert evaluate(format_time) == [
        "2023-03-12 02:30:00",
        "1969-12-31 23:59:59",
        "2024-01-01 10:00:00",
        None,
    ]
    assert evaluate(lambda time: interval_seconds(time, hour_bucket(time))) == [
        -1800.5,
        -3599.5,
        0,
        None,
    ]


def test_valid_transaction_flag_requires_id_greater_than_one(spark):
    assert apply(
        spark, lambda _: valid_transaction_flag("x"), "bigint", [None, -1, 0, 1, 2]
    ) == [0, 0, 0, 0, 1]


def test_composite_key_propagates_nulls(spark):
    assert apply(
        spark, lambda x: composite_key(F.lit("a"), x, F.lit(3)), "bigint", [2, None]
    ) == ["a+2+3", None]


def test_reserved_characters_in_name_values_are_escaped(spark):
    assert apply(spark, escaped, "string", ["a.b=c", "%2E", " é", None]) == [
        "a%2Eb%3Dc",
        "%252E",
        " é",
        None,
    ]


def test_quoted_names_round_trip_through_json(spark):
    names = [*odd_tables.NAMES, "{}", "}x}"]
    assert [
        json.loads(text + "}")["name"]
        for text in apply(spark, name_field, "string", names)
    ] == names


def test_name_parsing_matches_python_reference(spark):
    def parse_name(name):
        pairs = []
        for segment in name.split("."):
            if "=" in segment:
                pairs.append(segment.split("=", 1))
            elif pairs:
                pairs[-1][1] += "." + segment
        return [(label, None if value == "None" else value) for label, value in pairs]

    rng = random.Random(1)
    names = [
        "".join(rng.choices(["a", ".", "=", "None", "\n", "😀"], k=rng.randrange(9)))
        for _ in range(2000)
    ]
    actual = zip(
        apply(spark, name_labels, "string", names),
        apply(spark, name_values, "string", names),
    )
    assert [
        list(zip(labels, values, strict=True)) for labels, values in actual
    ] == list(map(parse_name, names))


def test_point_layouts(spark):
    row = event(
        "2016-08-19 10:00",
        10,
        location_id=2,
        display_id=3,
        method_id=0,
        channel_id=None,
    )
    counts_df = make_events_df(spark, [row]).withColumns(
        {"hour": F.col("served_ts"), "value": F.lit(2)}
    )

    def serialize_point(spec):
        return (
            counts_to_points(counts_df, spec)
            .select(metric_point_json(spec.tags))
            .first()[0]
        )

    assert serialize_point(replace(STANDARD_METRIC, what="per.hour")) == (
        '{"name":"ver=1.InstitutionID=10.ChannelID=None.LocationID=2.DisplayID=3.MarkServedMethodID=0.what=per%2Ehour",'
        '"timestamp":1471600800,"value":2,"tags":{"target_type":"counter"}}'
    )
    assert serialize_point(SHORT_METRIC) == (
        '{"name":"InstitutionID=10.LocationID=2.DisplayID=3.MarkServedMethodID=0",'
        '"timestamp":1471600800,"value":2,"tags":{}}'
    )


@pytest.mark.parametrize(
    "change",
    [
        {"tags": "{a:1}"},
        {"tags": "[]"},
        {"dimensions": ()},
        {"dimensions": (Dimension("V", "value"),)},
    ],
)
def test_invalid_metric_specs_are_rejected(change):
    with pytest.raises(ValueError):
        replace(STANDARD_METRIC, **change)


def test_payload_validation_matches_strict_json_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_payload(text):
        try:
            point = json.loads(text, parse_constant=reject_constant)
            fields = (point["name"], point["timestamp"], point["value"])
        except (ValueError, KeyError, TypeError):
            return (None, None, None)
        matches_schema = list(map(type, fields)) == [str, int, int] and all(
            -(2**63) <= n < 2**63 for n in fields[1:]
        )
        return fields if matches_schema else (None, None, None)

    # Fuzz the decoder with synthetic points, each mutated at one or two positions.
    rng = random.Random(2)
    valid_payloads = [
        '{"name":"a=b\\n","timestamp": 10,"value": -25,"tags": {"k":["v",1.5,true]} }',
        '{"name":"a=b","timestamp": 10,"value": 0,"tags": {"k":"v", "l": "w"} }',
    ]
    payloads = list(odd_tables.PAYLOADS)
    payloads += [
        f'{{"name":"a=1","timestamp":1,"value":2,"{key}":"y"}}'
        for key in ("_seal", "items", "broken")
    ]
    payloads.append(f'{{}}],"items":[{valid_payloads[1]}')
    for _ in range(20_000):
        text = rng.choice(valid_payloads)
        for position in rng.sample(range(len(text) + 1), rng.choice([1, 2])):
            replacement = rng.choice(["", *"{}[]\",:\\.e-+0 \t\n\x00\x0c'/é"])
            text = text[:position] + replacement + text[position + rng.choice([0, 1]) :]
        payloads.append(text)

    decoded = decode_points(
        create_small_df(
            spark, [{"payload": text} for text in payloads], "payload string"
        )
    ).collect()
    assert [
        row.payload
        for row in decoded
        if (row.name, row.timestamp, row.value) != parse_payload(row.payload)
    ] == []
    assert 1000 < sum(row.is_valid for row in decoded) < 19_000
