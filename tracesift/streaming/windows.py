"""Signature counts over event-time, sliding and session windows.

All three jobs pre-aggregate before the shuffle, so a high-volume signature adds one row per task and window. Windows
are stored in tables rather than watermarked state, so a record is merged into its window however late it arrives.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
    window,
)

from tracesift.defaults import AGGREGATE_BATCH_INTERVAL, MIN_REPEATS
from tracesift.functions.keys import FINGERPRINT_TYPE, fingerprint
from tracesift.functions.times import (
    HOUR,
    to_interval_string,
    to_micros,
    window_end_millis,
    window_start,
)
from tracesift.operators.signatures import has_trace, is_frequent
from tracesift.schema import (
    LOG_RECORDS_SCHEMA,
    SIGNATURE_FIELDS,
    SIGNATURE_PREFIX_FIELDS,
    string_columns_ddl,
)
from tracesift.session import run_concurrently, materialize_with_metric
from tracesift.sources.tables import AppendOnlyTable
from tracesift.streaming.job import (
    PERIOD_COL,
    RecordStreamJob,
    epoch_write_name,
    period_end_millis,
)

_SIGNATURE_COUNTS_SCHEMA = f"signature {FINGERPRINT_TYPE}, first_record_id bigint, {string_columns_ddl(SIGNATURE_PREFIX_FIELDS)}, number bigint"


def _to_signature_counts(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Map each record to a signature count of 1, or 0 if it has no trace."""
    first_record_id = col("record_id").alias("first_record_id")
    trace_count = has_trace().cast("bigint").alias("number")
    return records.select(
        fingerprint(SIGNATURE_FIELDS).alias("signature"),
        first_record_id,
        *SIGNATURE_PREFIX_FIELDS,
        trace_count,
        *extra_cols,
    )


def _totals() -> tuple[Column, Column]:
    return F.min("first_record_id").alias("first_record_id"), F.sum("number").alias(
        "number"
    )


class EventTimeSignatureCounter(RecordStreamJob):
    """Counts signatures in tumbling event-time windows on `logged_at`, and writes the counts to `windows`.

    A record whose event time is null, or differs from its arrival time by more than `tolerance`, goes to `rejected`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: timedelta = AGGREGATE_BATCH_INTERVAL,
        tolerance: timedelta = timedelta(minutes=10),
        period_duration: timedelta = HOUR,
    ):
        super().__init__(spark, folder)
        self.windows = self.by_period(
            "windows",
            f"window_end timestamp, {_SIGNATURE_COUNTS_SCHEMA}, message string",
        )
        self.rejected = AppendOnlyTable(
            spark, f"{folder}/rejected", f"{LOG_RECORDS_SCHEMA}, reason string"
        )
        self._window = window_duration
        self._tolerance = tolerance
        self._period = period_duration

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lag_micros = unix_micros("arrived_at") - unix_micros("logged_at")
        tolerance_micros = to_micros(self._tolerance)
        reason = (
            when(lag_micros.isNull(), "no_clock")
            .when(lag_micros > tolerance_micros, "late")
            .when(lag_micros < -tolerance_micros, "early")
        )
        return stream_df.withColumn("reason", reason)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        window_end = timestamp_millis(window_end_millis("logged_at", self._window))
        valid_records = batch_df.where("reason IS NULL")
        counts = _to_signature_counts(
            valid_records,
            "message",
            window_end.alias("window_end"),
            period_end_millis(window_end, self._period),
        )
        run_concurrently(
            self.spark,
            lambda: self.windows.merge(
                epoch_write_name(epoch_id), counts, self._add_up
            ),
            lambda: self.rejected.write_if_any(
                epoch_write_name(epoch_id), batch_df.where("reason IS NOT NULL")
            ),
        )

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        group_cols = [PERIOD_COL, "window_end", "signature"]
        first_record = struct("first_record_id", *SIGNATURE_PREFIX_FIELDS, "message")
        totals = counts.groupBy(*group_cols).agg(
            F.min(first_record).alias("first"), F.sum("number").alias("number")
        )
        return totals.select(*group_cols, "first.*", "number")


class SlidingWindowSignatureCounter(RecordStreamJob):
    """Counts signatures in sliding `windows`, which also detects bursts that span a batch boundary."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: timedelta = AGGREGATE_BATCH_INTERVAL,
        slide_duration: timedelta = timedelta(seconds=30),
        period_duration: timedelta = HOUR,
    ):
        super().__init__(spark, folder)
        self.windows = self.by_period(
            "windows", f"window_end timestamp, {_SIGNATURE_COUNTS_SCHEMA}"
        )
        self.trigger = slide_duration
        self._window = window_duration
        self._period = period_duration

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _to_signature_counts(stream_df.where(has_trace()), "arrived_at")

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        window_end = window(
            "arrived_at",
            to_interval_string(self._window),
            to_interval_string(self.trigger),
        )["end"]
        counts = batch_df.withColumn("window_end", window_end).select(
            "*", period_end_millis("window_end", self._period)
        )
        self.windows.merge(epoch_write_name(epoch_id), counts, self._add_up)

    def frequent(self, min_repeats: int = MIN_REPEATS) -> DataFrame:
        return self.windows.read().where(is_frequent(min_repeats))

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy(
            PERIOD_COL, "window_end", "signature", *SIGNATURE_PREFIX_FIELDS
        ).agg(*_totals())


class SignatureSessionizer(RecordStreamJob):
    """Groups each signature's records into sessions (`episodes`) that end after more than `gap` of inactivity.

    A session is stored in the period of its last record, so a new record can only affect periods from `gap` before
    its arrival time onward.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = AGGREGATE_BATCH_INTERVAL,
        period_duration: timedelta = HOUR,
    ):
        super().__init__(spark, folder)
        self.episodes = self.by_period(
            "episodes",
            f"{_SIGNATURE_COUNTS_SCHEMA}, started_at timestamp, ended_at timestamp",
        )
        self._gap, self._period = gap, period_duration

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        session_bounds = (
            col("arrived_at").alias(col_name) for col_name in ("started_at", "ended_at")
        )
        return _to_signature_counts(stream_df.where(has_trace()), *session_bounds)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        # Records in one gap-length window share a session, so pre-aggregating bounds a signature's rows by elapsed time.
        partial_sessions = self._join(
            batch_df.withColumn("episode", window_start("started_at", self._gap))
        )
        lookback_start = timestamp_micros(
            unix_micros("started_at") - to_micros(self._gap)
        )
        partial_sessions, first_period = materialize_with_metric(
            partial_sessions, F.min(window_end_millis(lookback_start, self._period))
        )
        if first_period is None:
            return
        affected_periods = [
            period for period in self.episodes.keys() if period >= first_period
        ]
        signature_window = Window.partitionBy("signature").orderBy("started_at")
        max_previous_end = F.max("ended_at").over(
            signature_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_session_ids = (
            partial_sessions.unionByName(
                self.episodes.read(affected_periods).drop(PERIOD_COL)
            )
            .withColumn(
                "follows_silence",
                unix_micros("started_at") - unix_micros(max_previous_end)
                > to_micros(self._gap),
            )
            .withColumn("episode", count_if("follows_silence").over(signature_window))
        )
        sessions = self._join(with_session_ids).select(
            "*", period_end_millis("ended_at", self._period)
        )
        self.episodes.replace(epoch_write_name(epoch_id), sessions, affected_periods)

    def frequent(self, min_repeats: int = MIN_REPEATS) -> DataFrame:
        """Return the sessions that meet the `min_repeats` threshold, including those that are still open."""
        return self.episodes.read().where(is_frequent(min_repeats))

    @staticmethod
    def _join(partial_sessions: DataFrame) -> DataFrame:
        session_bounds = F.min("started_at").alias("started_at"), F.max(
            "ended_at"
        ).alias("ended_at")
        return (
            partial_sessions.groupBy("signature", *SIGNATURE_PREFIX_FIELDS, "episode")
            .agg(*_totals(), *session_bounds)
            .drop("episode")
        )
