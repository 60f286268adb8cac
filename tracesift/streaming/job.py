"""Base classes for streaming jobs, and helpers that assign rows to batches and periods.

No job relies on input order or on a watermark. A row's batch or window is derived from its own timestamp, and results
are stored in tables partitioned by *period*. A micro-batch updates only the affected periods, so arbitrarily late rows
are neither dropped nor assigned to a different window.
"""

from abc import ABC, abstractmethod
from dataclasses import replace
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tracesift.defaults import AGGREGATE_BATCH_INTERVAL
from tracesift.functions.times import to_interval_string, window_end_millis
from tracesift.schema import LOG_RECORDS_SCHEMA, SIGNATURE_ROWS_SCHEMA
from tracesift.sources.feeds import Feed
from tracesift.sources.tables import PartitionedTable

Mode = Literal["live", "catch-up", "replay"]

PERIOD_COL = "period"


def epoch_write_name(epoch_id: int) -> str:
    """Return the write name for a micro-batch. Spark retries a micro-batch with the same epoch ID and rows."""
    return f"epoch-{epoch_id:010d}"


def period_end_millis(time_col: Column | str, duration: timedelta) -> Column:
    """Return the end, in milliseconds, of the Unix-epoch-aligned period that contains `time_col`."""
    return window_end_millis(time_col, duration).alias(PERIOD_COL)


def derive_batch_id(batch_interval: timedelta, by_clock: bool) -> Column:
    """Return a row's `batch_id`: the end of its arrival window, or the trigger time if `by_clock` is set."""
    # In a stream, current_timestamp is the trigger time recorded in the checkpoint, so it is stable across retries.
    return (
        unix_millis(current_timestamp())
        if by_clock
        else window_end_millis("arrived_at", batch_interval)
    )


class StreamJob(ABC):
    """Base class for jobs whose results are independent of row order, micro-batch boundaries and restarts."""

    input_schema: str
    trigger: timedelta = AGGREGATE_BATCH_INTERVAL
    # Whether per-row processing is expensive enough to parallelize even a small table across all cores.
    costly_rows = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Process one micro-batch of prepared rows. The same micro-batch may be retried after a restart."""

    def finish(self) -> None:
        """Signal the end of input and flush any alerts that were waiting for later rows."""

    def run(self, feed: Feed, mode: Mode) -> None:
        {"live": self.follow, "catch-up": self.catch_up, "replay": self.replay}[mode](
            feed
        )

    def follow(self, feed: Feed) -> None:
        """Process the feed at every trigger until the job is stopped."""
        _await_termination(
            self.start(feed.open(self.spark, self.input_schema), endless=True)
        )

    def catch_up(self, feed: Feed) -> None:
        """Process the data that has arrived since the last run, then stop."""
        if self.costly_rows and not feed.readers and feed.is_small(self.spark):
            feed = replace(feed, readers=self.spark.sparkContext.defaultParallelism)
        _await_termination(self.start(feed.open(self.spark, self.input_schema)))

    def replay(self, feed: Feed) -> None:
        """Process a bounded input to completion. If interrupted, calling this again resumes from the checkpoint."""
        self.catch_up(feed)
        self.finish()

    def start(self, stream_df: DataFrame, *, endless: bool = False) -> StreamingQuery:
        """Start the query from its checkpoint. Unless `endless` is set, it stops after the currently available rows."""
        trigger = (
            {"processingTime": to_interval_string(self.trigger)}
            if endless
            else {"availableNow": True}
        )
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.process)
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def by_period(self, table_name: str, schema: str) -> PartitionedTable:
        """Return one of the job's tables, with the partition column `period` added to its `schema`."""
        return PartitionedTable(
            self.spark,
            f"{self.folder}/{table_name}",
            f"{schema}, {PERIOD_COL} bigint",
            PERIOD_COL,
        )


class RecordStreamJob(StreamJob):
    """Base class for jobs that consume parsed log records."""

    input_schema = LOG_RECORDS_SCHEMA


class SignatureStreamJob(StreamJob):
    """Base class for jobs that consume signature rows."""

    input_schema = SIGNATURE_ROWS_SCHEMA


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
