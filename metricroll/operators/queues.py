"""Operators for queues of encoded points, such as those left by interrupted runs.

Queue rows have ``site_id``, ``run_no``, ``seq`` and ``payload``. The data may be heavily skewed by queue, site or
name, so every ordered step uses ``operators.ordering``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import bounded_tasks, checkpoint_df
from metricroll.functions.points import batch_body_json
from metricroll.functions.predicates import is_accepted
from metricroll.operators.batching import (
    BATCH_SIZE,
    batch_for_position,
    collect_ordered_texts,
)
from metricroll.operators.encoding import decode_points
from metricroll.operators.ordering import cumulative_max_exclusive, number_rows
from metricroll.schema import QUEUE_KEY, QUEUE_BATCH_KEY

# Deduplication key for points.
_POINT_KEYS = ("site_id", "name", "timestamp")


def batch_queues(queued: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch each queue into request bodies in ``seq`` order. Payloads pass through unchanged, even if malformed."""
    return (
        number_rows(queued, QUEUE_KEY, ["seq"], "position")
        .groupBy(
            *QUEUE_KEY, batch_for_position("position", batch_size).alias("batch_no")
        )
        .agg(
            F.count("*").alias("n_points"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            batch_body_json(collect_ordered_texts("seq", F.col("payload"))).alias(
                "body"
            ),
        )
    )


def posts_per_batch(posts: DataFrame) -> DataFrame:
    """Deduplicate a request log and return ``n_posts``, ``n_accepted`` and ``last_posted_ts`` for each batch."""
    return (
        posts.distinct()
        .groupBy(*QUEUE_BATCH_KEY)
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(is_accepted()).alias("n_accepted"),
            F.max("posted_ts").alias("last_posted_ts"),
        )
    )


def pending_batches(
    queued: DataFrame, posts: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return batches with no accepted request in the log. ``is_next`` marks each queue's first pending batch."""
    pending = checkpoint_df(
        batch_queues(queued, batch_size)
        .join(posts_per_batch(posts), list(QUEUE_BATCH_KEY), "left")
        .fillna(0, ["n_posts", "n_accepted"])
        .filter(F.col("n_accepted") == 0)
        .drop("body", "n_accepted")
    )
    next_batches = pending.groupBy(*QUEUE_KEY).agg(
        F.min("batch_no").alias("batch_no"), F.lit(True).alias("is_next")
    )
    return pending.join(next_batches, list(QUEUE_BATCH_KEY), "left").fillna(
        False, ["is_next"]
    )


def compact_queues(points: DataFrame) -> DataFrame:
    """Merge each site's valid, decoded points into one queue numbered by ``new_seq``, keeping the latest duplicate."""
    latest_record = F.max(F.struct("run_no", "seq", "value", "payload"))
    deduplicated = (
        points.groupBy(*_POINT_KEYS)
        .agg(
            latest_record.alias("newest"),
            F.count("*").alias("n_copies"),
            (F.min("value") != F.max("value")).alias("values_differ"),
        )
        .select(
            *_POINT_KEYS,
            "newest.value",
            "newest.run_no",
            "n_copies",
            "values_differ",
            "newest.payload",
        )
    )
    return number_rows(
        checkpoint_df(deduplicated),
        ["site_id"],
        ["timestamp", "name"],
        "new_seq",
        start=1,
    )


def find_late_points(queued: DataFrame) -> DataFrame:
    """Return the points a receiver would drop because they are at or before their series' high-water mark.

    ``high_mark`` is the latest timestamp previously sent for the series. ``reason`` is ``repeat`` if the same hour was
    already sent, otherwise ``out_of_order``.
    """
    row_key = [*QUEUE_KEY, "seq"]
    with bounded_tasks(queued):
        points = checkpoint_df(
            decode_points(queued)
            .filter("is_valid")
            .select(*row_key, "name", "timestamp", "value")
        )
        with_high_mark = cumulative_max_exclusive(
            points, ["site_id", "name"], ["run_no", "seq"], high_mark=F.col("timestamp")
        )
        # Join first occurrences back on the unique row key, so heavily duplicated points cause no skew.
        first_occurrences = (
            points.groupBy(*_POINT_KEYS)
            .agg(F.min(F.struct("run_no", "seq")).alias("first"))
            .select("site_id", "first.*", F.lit("out_of_order").alias("reason"))
        )
        late_points = with_high_mark.filter(F.col("high_mark") >= F.col("timestamp"))
        # Force a sort-merge join: most points are first occurrences, so that side must not be broadcast.
        return checkpoint_df(
            late_points.join(first_occurrences.hint("merge"), row_key, "left").fillna(
                "repeat", ["reason"]
            )
        )
