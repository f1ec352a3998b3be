import pytest
from pyspark.sql import functions as F

from metricroll.cluster import create_small_df
from metricroll.sinks.outbox import Outbox
from tests.helpers import RecordingReceiver, ts, collect_sorted

RUN_TIME = ts("2024-01-20 11:05")


def make_staged_outbox(spark, tmp_path, batches_per_shard, leg_batches=1000):
    rows = [
        {
            "shard": shard,
            "batch_no": batch_no,
            "n_points": 1,
            "body": f'["é{shard}-{batch_no}"]',
        }
        for shard, n_batches in enumerate(batches_per_shard)
        for batch_no in reversed(range(n_batches))
    ]
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    outbox.stage(
        create_small_df(
            spark, rows, "shard int, batch_no bigint, n_points bigint, body string"
        ),
        leg_batches,
    )
    return outbox


def lane(receiver, shard):
    return [
        request["batch_no"]
        for request in receiver.requests()
        if request["shard"] == shard
    ]


@pytest.mark.parametrize("leg_batches", [2, 1000])
def test_batches_are_delivered_once_and_in_order_per_shard(
    spark, tmp_path, leg_batches
):
    outbox = make_staged_outbox(spark, tmp_path, [7, 1, 3], leg_batches)
    receiver = RecordingReceiver(tmp_path / "got")
    assert outbox.sweep(receiver.sender(), RUN_TIME)
    assert outbox.sweep(receiver.sender(), RUN_TIME)
    assert outbox.receipts().count() == outbox.receipts().count() == 11
    assert [lane(receiver, shard) for shard in range(3)] == [
        list(range(7)),
        [0],
        [0, 1, 2],
    ]
    assert {request["body"] for request in receiver.requests()} == {
        row.body for row in outbox.batches().collect()
    }


@pytest.mark.parametrize("leg_batches", [1, 3, 1000])
def test_failed_batch_blocks_only_its_shard_until_next_sweep(
    spark, tmp_path, set_conf, leg_batches
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")

    def get_status(request):
        return (
            None
            if (request.batch["shard"], request.batch["batch_no"]) == (0, 2)
            and request.attempt < 5
            else 200
        )

    outbox = make_staged_outbox(spark, tmp_path, [5, 5], leg_batches)
    receiver = RecordingReceiver(tmp_path / "got", get_status)
    assert not outbox.sweep(receiver.sender(connections=1), RUN_TIME)
    assert (lane(receiver, 0), lane(receiver, 1)) == ([0, 1, 2, 2, 2], [0, 1, 2, 3, 4])

    restarted = Outbox(spark, outbox.path)
    assert restarted.sweep(receiver.sender(), RUN_TIME)
    assert (lane(receiver, 0)[5:], lane(receiver, 1)[5:]) == ([2, 2, 3, 4], [])
    status = collect_sorted(
        restarted.batch_status().filter("shard = 0"),
        "batch_no",
        "attempts",
        "accepted_sweep",
    )
    assert status == [(0, 1, 1), (1, 1, 1), (2, 5, 2), (3, 1, 2), (4, 1, 2)]


def test_queue_stays_in_one_task_when_aqe_replans_receipts_join(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    outbox = Outbox(spark, str(tmp_path), ["queue"])
    receiver = RecordingReceiver(tmp_path / "got", lambda request: 503)
    batches = spark.range(210).selectExpr(
        "id % 7 AS queue", "id div 7 AS batch_no", "1 AS n_points", "'[]' AS body"
    )
    outbox.stage(batches)
    for _ in range(2):
        outbox.sweep(receiver.sender(attempts=1), RUN_TIME)
    assert [request["batch_no"] for request in receiver.requests()] == [0] * 14


def test_task_retry_resends_only_its_chunk_with_same_idempotency_keys(spark, tmp_path):
    marker = tmp_path / "crashed"

    def crash_once(request):
        if request.batch["batch_no"] == 4 and not marker.exists():
            marker.touch()
            raise RuntimeError("executor lost")
        return 200

    outbox = make_staged_outbox(spark, tmp_path, [6], leg_batches=3)
    receiver = RecordingReceiver(tmp_path / "got", crash_once)
    assert outbox.sweep(receiver.sender(), RUN_TIME)
    assert lane(receiver, 0) == [0, 1, 2, 3, 3, 4, 5]
    assert len({request["key"] for request in receiver.requests()}) == 6
    assert collect_sorted(outbox.receipts(), "batch_no") == [
        (batch_no,) for batch_no in range(6)
    ]


def test_restaged_batches_get_new_idempotency_keys(spark, tmp_path):
    receiver = RecordingReceiver(tmp_path / "got")
    for _ in range(2):
        make_staged_outbox(spark, tmp_path, [1]).sweep(receiver.sender(), RUN_TIME)
    assert len({request["key"] for request in receiver.requests()}) == 2


def test_empty_outbox_sends_no_requests(spark, tmp_path):
    outbox = make_staged_outbox(spark, tmp_path, [])
    receiver = RecordingReceiver(tmp_path / "got")
    assert outbox.sweep(receiver.sender(), RUN_TIME)
    assert receiver.requests() == [] and outbox.receipts().isEmpty()


def test_restaging_overwrites_batches_and_invalidates_receipts(spark, tmp_path):
    make_staged_outbox(spark, tmp_path, [3]).sweep(
        RecordingReceiver(tmp_path / "got").sender(), RUN_TIME
    )
    outbox = make_staged_outbox(spark, tmp_path, [1])
    assert collect_sorted(outbox.batch_status(), "batch_no", "attempts") == [(0, 0)]
    assert collect_sorted(outbox.manifest(), F.col("body_bytes")) == [(9,)]
