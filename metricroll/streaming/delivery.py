"""Run the metric job on a stream, and track delivery status from a stream of request logs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricroll.cluster import checkpoint_df
from metricroll.functions.predicates import is_accepted
from metricroll.functions.times import epoch_day, time_literal
from metricroll.operators.counts import tally, with_missing_flags
from metricroll.operators.joins import join_null_safe
from metricroll.plans.job import MetricJob
from metricroll.plans.merges import reduce_by
from metricroll.schema import QUEUE_BATCH_KEY
from metricroll.sinks.tables import distinct_partitions
from metricroll.streaming.runner import StreamContext
from metricroll.streaming.running_counts import QUARANTINE
from metricroll.windows import DEFAULT_LAG_HOURS, due_window

log = logging.getLogger(__name__)

OPEN_HOURS = "open_hours"
POSTS = "posts"
BATCH_STATUS = "batch_status"


class ExcludedRows(NamedTuple):
    """Running totals of rows excluded from the counts: quarantined rows, and late rows for hours already delivered."""

    n_quarantined: int
    n_late: int


@dataclass(frozen=True)
class DeliveryStream:
    """Streaming metric job. An hour is closed and delivered once event time has advanced ``lag_hours`` past it.

    Every row is accounted for. Rows with a null timestamp or one later than ``clock`` go to the ``quarantine`` table,
    since a future timestamp would close hours that have not begun. Rows for an hour before the job's pointer are
    counted as late. All others are buffered in the ``open_hours`` table. That table replaces Spark's streaming state,
    whose watermark is independent of the pointer and would drop late rows before their series could be registered.
    Each micro-batch extends the job's series catalogue, so history is never rescanned.

    Attributes:
        start: the first hour to deliver if the job has no pointer. Only the value at the stream's first start matters.
        clock: returns the current time on the source's clock.
        untimed_series: whether a row with a null timestamp still registers its series, as it does in a scheduled run.
    """

    job: MetricJob
    home: StreamContext
    start: datetime | None = None
    lag_hours: int = DEFAULT_LAG_HOURS
    clock: Callable[[], datetime] = datetime.now
    untimed_series: bool = True

    def follow(self, events: DataFrame) -> StreamingQuery:
        """Start the stream. A micro-batch replayed after a failure resumes its run instead of creating a duplicate."""
        events = with_missing_flags(events, self.job.spec)
        self.job.spec.check_source(events.schema)
        self._first_open_hour()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.take_in(batch_df, batch_id)
            self._ship_closed_hours()

        return self.home.for_each_batch(events, process_batch)

    def usable(self, events: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Filter to the events that can be counted, or can at least register their series."""
        is_not_future = F.col(self.job.spec.time_column) <= time_literal(
            as_of or self.clock()
        )
        return events.filter(F.coalesce(is_not_future, F.lit(self.untimed_series)))

    def take_in(self, events: DataFrame, load_id: int | str) -> None:
        """Ingest a load idempotently. Pass a string ``load_id`` to backfill earlier events that are not in the stream."""
        spec = self.job.spec
        quarantine = self.home.table(QUARANTINE)
        open_hours = self.home.table(OPEN_HOURS)
        if open_hours.has_load(load_id):
            return
        excluded = self.left_out()
        since = self._first_open_hour()
        now = self.clock()
        invalid_df = events.filter(
            F.isnull(spec.time_column) | (F.col(spec.time_column) > time_literal(now))
        )
        metadata = {
            "clock": now.isoformat(),
            "n_rows": F.count("*") + excluded.n_quarantined,
        }
        quarantine.append(invalid_df, load=load_id, notes=metadata)

        # Use the stored clock value so that a retry splits the rows the same way as the first attempt.
        valid_df = self.usable(
            events, datetime.fromisoformat(quarantine.notes["clock"])
        )
        counts = checkpoint_df(tally(valid_df, spec, F.lit(True), n_rows=F.count("*")))
        if spec.zero_fill:
            self.job.state.catalogue(spec).extend(counts.filter("is_known"))
        is_open = F.col("hour") >= time_literal(since)
        if n_late := counts.filter(~is_open).agg(F.sum("n_rows")).first()[0] or 0:
            log.warning(
                "load %s has %s rows from before %s, which are not counted",
                load_id,
                n_late,
                since,
            )

        pending_df = counts.drop("is_known", "n_rows")
        if open_hours.exists:
            pending_df = reduce_by(["hour", *spec.series], value=F.sum)(
                pending_df.union(open_hours.read())
            )
        metadata = {
            "since": since.isoformat(),
            "newest": F.max("hour").cast("string"),
            "n_late": excluded.n_late + n_late,
        }
        open_hours.replace(pending_df.filter(is_open), load=load_id, notes=metadata)

    def left_out(self) -> ExcludedRows:
        """Return the excluded row totals across all loads. First-load history from before the pointer counts as late."""
        quarantine = self.home.table(QUARANTINE)
        open_hours = self.home.table(OPEN_HOURS)
        return ExcludedRows(
            quarantine.notes.get("n_rows", 0), open_hours.notes.get("n_late", 0)
        )

    def _first_open_hour(self) -> datetime:
        stored_since = self.home.table(OPEN_HOURS).notes.get("since")
        since = self.job.state.taken_until() or (
            datetime.fromisoformat(stored_since) if stored_since else self.start
        )
        if since is None:
            raise ValueError("the job has no pointer, so the stream needs a start")
        return since

    def _ship_closed_hours(self) -> None:
        job = self.job
        open_hours = self.home.table(OPEN_HOURS)
        now = self.clock()
        job.resume(now)
        max_hour = open_hours.notes["newest"]
        if window := max_hour and due_window(
            self._first_open_hour(), datetime.fromisoformat(max_hour), self.lag_hours
        ):
            counts = open_hours.read()
            catalogue = job.state.catalogue(job.spec)
            job.ship(
                counts,
                catalogue.read() if job.spec.zero_fill else catalogue.including(counts),
                window,
                now,
            )


def track_batches(posts: DataFrame, context: StreamContext) -> StreamingQuery:
    """Upsert one status row per batch from request logs that may be duplicated and out of order.

    A duplicate can arrive arbitrarily late, so rows are deduplicated against the ``posts`` table rather than
    streaming state. Each micro-batch reads only the partitions for the days it contains.
    """
    reducer = reduce_by(
        QUEUE_BATCH_KEY,
        n_posts=F.sum,
        first_posted_ts=F.min,
        accepted_ts=F.min,
        last_post=F.max,
    )

    def upsert_status(batch_df: DataFrame, batch_id: int) -> None:
        posts_table = context.table(POSTS)
        partition = posts_table.ring(epoch_day("posted_ts"))
        new_df = batch_df.distinct()
        if posts_table.exists:
            new_df = join_null_safe(
                new_df,
                posts_table.read(distinct_partitions(batch_df, partition)),
                batch_df.columns,
                "left_anti",
            )
        new_df = checkpoint_df(new_df)
        updates_df = new_df.select(
            *QUEUE_BATCH_KEY,
            F.lit(1).alias("n_posts"),
            F.col("posted_ts").alias("first_posted_ts"),
            F.when(is_accepted(), F.col("posted_ts")).alias("accepted_ts"),
            F.struct("posted_ts", "status").alias("last_post"),
        )
        # Order matters: after a failure between the writes, the retry finds the same new rows and skips only the merge.
        context.table(BATCH_STATUS).merge(
            updates_df, reducer, ordinal=F.col("run_no"), load=batch_id
        )
        posts_table.append(new_df, partition=partition, load=batch_id)

    return context.for_each_batch(posts, upsert_status)


def batch_status(context: StreamContext) -> DataFrame:
    """Read the output of ``track_batches``: ``n_posts``, ``first_posted_ts``, ``accepted_ts`` and ``last_status``."""
    return (
        context.table(BATCH_STATUS)
        .read()
        .withColumn("last_status", F.col("last_post.status"))
        .drop("last_post")
    )
