"""Assemble a stream of console lines into log records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracesift.defaults import MONITOR_BATCH_INTERVAL
from tracesift.operators.console import (
    FRAGMENT_SCHEMA,
    as_log_records,
    assemble_fragments,
    parse_line_fragments,
)
from tracesift.schema import CONSOLE_LINES_SCHEMA, LOG_FIELDS, string_columns_ddl
from tracesift.session import run_concurrently, materialize
from tracesift.streaming.job import (
    PERIOD_COL,
    StreamJob,
    epoch_write_name,
    period_end_millis,
)


class TraceAssembler(StreamJob):
    """Assembles each period's lines independently, and reassembles a period whenever it receives more lines.

    A record is written to `finished` once its host has sent the next header within the period. A host's last record
    in a period, and its lines before the period's first header, are stored in `open` and merged by `records`. Tables
    are used instead of per-host operator state, which would route all lines of a busy host through a single task.
    """

    input_schema = CONSOLE_LINES_SCHEMA
    trigger = MONITOR_BATCH_INTERVAL

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_duration: timedelta = timedelta(minutes=5),
    ):
        super().__init__(spark, folder)
        schema = f"line_id bigint, host string, arrived_at timestamp, {string_columns_ddl(LOG_FIELDS)}, trace_lines bigint"
        self.finished = self.by_period("finished", schema)
        self._open = self.by_period("open", FRAGMENT_SCHEMA)
        self._seen = self.by_period("seen", FRAGMENT_SCHEMA)
        self._period = period_end_millis("arrived_at", period_duration)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_line_fragments(stream_df).select("*", self._period)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        write_name = epoch_write_name(epoch_id)
        if affected_periods := self._seen.append(write_name, batch_df):
            fragments = materialize(
                assemble_fragments(
                    self._seen.read(affected_periods), ["host", PERIOD_COL]
                )
            )
            is_finished = col("header").isNotNull() & ~col("is_last")
            finished_records = as_log_records(fragments.where(is_finished)).select(
                "*", self._period
            )
            run_concurrently(
                self.spark,
                lambda: self.finished.replace(write_name, finished_records),
                lambda: self._open.replace(write_name, fragments.where(~is_finished)),
            )

    def records(self) -> DataFrame:
        """Return all records, including each host's possibly incomplete last one. Call this between micro-batches."""
        return (
            self.finished.read()
            .drop(PERIOD_COL)
            .unionByName(as_log_records(assemble_fragments(self._open.read())))
        )
