"""Delivery reports built from the request log. Duplicate log rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.functions.predicates import is_accepted
from metricroll.operators.batching import BATCH_SIZE
from metricroll.operators.queues import posts_per_batch
from metricroll.schema import QUEUE_KEY, QUEUE_BATCH_KEY

# Salt the join key to avoid skew on large runs: BATCHES_PER_SALT consecutive batches share one of NUM_SALT_BUCKETS salts.
BATCHES_PER_SALT = 1024
NUM_SALT_BUCKETS = 1024


def reconcile_batches(
    runs: DataFrame, posts: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Reconcile completed runs with the request log, counting accepted, duplicate and unsent batches and lost points.

    Dry runs are excluded. Expected batches are never enumerated, so cost scales with the log, not the reported run size.
    """
    batch_no = F.col("batch_no")
    expected_batches = F.col("expected_batches")
    non_dry_runs = runs.filter(~F.col("dry_run") & (F.col("n_points") > 0)).select(
        *QUEUE_KEY,
        "n_points",
        F.expr(f"(n_points - 1) div {batch_size} + 1").alias("expected_batches"),
    )

    # The first lost batch is batch 0 or directly follows a posted batch, so add those candidates as rows with no posts.
    candidate_batches = posts_per_batch(posts).select(
        *QUEUE_KEY,
        F.expr(
            "stack(2, batch_no, n_accepted, try_add(batch_no, 1), NULL) AS (batch_no, n_accepted)"
        ),
    )
    batches = (
        candidate_batches.unionByName(
            non_dry_runs.select(*QUEUE_KEY, F.lit(0).alias("batch_no")),
            allowMissingColumns=True,
        )
        .groupBy(*QUEUE_BATCH_KEY)
        .agg(F.max("n_accepted").alias("n_accepted"))
        .withColumn(
            "salt", F.expr(f"batch_no div {BATCHES_PER_SALT} % {NUM_SALT_BUCKETS}")
        )
    )
    salts = F.sequence(
        F.lit(0),
        F.least(
            F.expr(f"(expected_batches - 1) div {BATCHES_PER_SALT}"),
            F.lit(NUM_SALT_BUCKETS - 1),
        ),
    )

    accepted = F.coalesce(F.col("n_accepted") > 0, F.lit(False))
    batch_points = F.least(F.lit(batch_size), F.col("n_points") - batch_no * batch_size)
    return (
        batches.join(
            non_dry_runs.withColumn("salt", F.explode(salts)), [*QUEUE_KEY, "salt"]
        )
        .filter((batch_no >= 0) & (batch_no < expected_batches))
        .groupBy(*QUEUE_KEY, "expected_batches", "n_points")
        .agg(
            F.count_if(accepted).alias("accepted_batches"),
            F.count_if(F.col("n_accepted") > 1).alias("doubled_batches"),
            (expected_batches - F.count("n_accepted")).alias("unposted_batches"),
            (
                F.col("n_points") - F.sum(F.when(accepted, batch_points).otherwise(0))
            ).alias("lost_points"),
            F.min(F.when(~accepted, batch_no)).alias("first_lost_batch"),
        )
        .drop("n_points")
    )


def delivery_health(posts: DataFrame) -> DataFrame:
    """Return request counts by outcome, accepted bytes and the most frequent rejection status per site and day."""
    status_counts = (
        posts.distinct()
        .groupBy("site_id", F.to_date("posted_ts").alias("day"), "status")
        .agg(
            F.count("*").alias("n"),
            F.coalesce(F.sum("body_length"), F.lit(0)).alias("bytes"),
        )
    )
    accepted = is_accepted()
    unanswered = F.isnull("status")
    refused = ~accepted & ~unanswered
    n_accepted, n_refused, n_unanswered = (
        F.sum(F.when(outcome, F.col("n")).otherwise(0))
        for outcome in (accepted, refused, unanswered)
    )
    return status_counts.groupBy("site_id", "day").agg(
        F.sum("n").alias("n_posts"),
        n_accepted.alias("n_accepted"),
        n_refused.alias("n_refused"),
        n_unanswered.alias("n_unanswered"),
        (n_accepted / F.sum("n")).alias("accepted_share"),
        F.sum(F.when(accepted, F.col("bytes")).otherwise(0)).alias("accepted_bytes"),
        F.min(F.when(refused, F.struct(-F.col("n"), "status")))["status"].alias(
            "top_refusal"
        ),
    )
