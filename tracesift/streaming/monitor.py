"""Monitor console lines and save every batch that contains the error marker."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tracesift.defaults import MONITOR_BATCH_INTERVAL
from tracesift.functions.times import to_millis
from tracesift.operators.capture import CaptureRule, capture_new_lines
from tracesift.operators.signatures import batch_end
from tracesift.schema import CONSOLE_LINES_SCHEMA
from tracesift.session import run_concurrently, materialize
from tracesift.sources.feeds import Feed
from tracesift.sources.formats import TEXT
from tracesift.sources.tables import AppendOnlyTable
from tracesift.streaming.job import (
    Mode,
    StreamJob,
    derive_batch_id,
    epoch_write_name,
    period_end_millis,
)

CAPTURED_LINES_SCHEMA = (
    f"{CONSOLE_LINES_SCHEMA}, batch_end timestamp, is_match boolean, error_code string"
)
BATCHES_PER_PERIOD = 150


class Monitor(StreamJob):
    """Appends captured lines to `text` as plain text. With a substring rule, matching lines also go to `matches`.

    Plain text can't distinguish null from empty or record a line's batch or host, so `captured` stores the full rows.
    A marker may arrive long after the other lines of its batch, so all lines are retained in `seen`. With `by_clock`,
    each trigger is a complete batch, so no state is needed.
    """

    input_schema = CONSOLE_LINES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: CaptureRule = CaptureRule(),
        batch: timedelta = MONITOR_BATCH_INTERVAL,
        *,
        by_clock: bool = False,
    ):
        if rule.carry_over and by_clock:
            raise ValueError(
                "Carry-over needs consecutive batches, so they must be cut by arrival time."
            )
        super().__init__(spark, folder)
        self.trigger = batch
        self.text = AppendOnlyTable(spark, f"{folder}/text", "line_text string", TEXT)
        self.matches = AppendOnlyTable(
            spark, f"{folder}/matches", "line_text string", TEXT
        )
        self.captured = AppendOnlyTable(
            spark, f"{folder}/captured", CAPTURED_LINES_SCHEMA
        )
        self._seen = self.by_period(
            "seen", f"{CONSOLE_LINES_SCHEMA}, batch_id bigint, epoch bigint"
        )
        self._rule, self._by_clock = rule, by_clock

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "batch_id", derive_batch_id(self.trigger, self._by_clock)
        )

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        write_name = epoch_write_name(epoch_id)
        lines = batch_df.withColumn("epoch", lit(epoch_id).cast("bigint"))
        candidate_lines = (
            lines if self._by_clock else self._with_earlier(write_name, lines)
        )
        lines = capture_new_lines(candidate_lines, self._rule, self.trigger, epoch_id)
        if lines is None:
            return
        sort_cols = ("arrived_at", "line_id")
        lines = materialize(
            lines.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        ).select("*", batch_end())
        outputs = {self.text: lines, self.captured: lines}
        if self._rule.match == "substring":
            outputs[self.matches] = lines.where("is_match")
        run_concurrently(
            self.spark,
            *(partial(table.write, write_name, df) for table, df in outputs.items()),
        )

    def _with_earlier(self, write_name: str, lines: DataFrame) -> DataFrame:
        """Store `lines` and return them with all previously seen lines whose capture they may affect or depend on."""
        period_duration = BATCHES_PER_PERIOD * self.trigger
        periods = self._seen.append(
            write_name,
            lines.select("*", period_end_millis("arrived_at", period_duration)),
        )
        offsets = (-1, 0, 1) if self._rule.carry_over else (0,)
        return self._seen.read(
            period + offset * to_millis(period_duration)
            for period in periods
            for offset in offsets
        )


def run_monitor(
    spark: SparkSession,
    source: str,
    consumer_group: str,
    topics: str | None,
    readers: int | None,
    folder: str,
    mode: Mode,
    rule: CaptureRule = CaptureRule(),
    batch: timedelta = MONITOR_BATCH_INTERVAL,
) -> Monitor:
    """Monitor the comma-separated `topics` of `source`. Each consumer group has its own subfolder and checkpoint."""
    job = Monitor(
        spark,
        f"{folder}/{consumer_group}",
        rule,
        batch,
        by_clock=mode == "live" and not rule.carry_over,
    )
    job.run(Feed(source, topics, consumer_group, readers), mode)
    return job
