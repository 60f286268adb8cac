"""Queries that replay a table through a streaming job and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from tracesift.jobs.outliers import train_outlier_model
from tracesift.operators.backlog import OUTLIERS, mark_history
from tracesift.operators.capture import CaptureRule, with_carried_over
from tracesift.operators.centres import Centres
from tracesift.operators.features import TermWeights, count_terms, tokenize
from tracesift.schema import SIGNATURE_PREFIX_FIELDS
from tracesift.session import new_scratch_path
from tracesift.sources.feeds import Feed
from tracesift.sources.inputs import input_path, read_input
from tracesift.streaming.cooldown import AlertCooldown
from tracesift.streaming.job import PERIOD_COL
from tracesift.streaming.learning import HOUR_COL, RunningCentroids, RunningTermWeights
from tracesift.streaming.monitor import run_monitor
from tracesift.streaming.new_traces import NewTraceDetector
from tracesift.streaming.outliers import (
    FrozenModelOutlierDetector,
    WindowedOutlierDetector,
)
from tracesift.streaming.resends import ResendDeduplicator
from tracesift.streaming.stack_traces import TraceAssembler
from tracesift.streaming.windows import (
    EventTimeSignatureCounter,
    SignatureSessionizer,
    SlidingWindowSignatureCounter,
)

LINE_COLUMNS = ("line_id", "batch_end", "line_text")


def monitor_marker_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture all console lines of each 2-second batch in which a line exactly matches the error marker."""
    return _run_capture_job(spark, data_dir, CaptureRule()).select(*LINE_COLUMNS)


def stream_marker_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture all lines of each batch in which a line contains the marker, and extract the error codes."""
    return _run_capture_job(spark, data_dir, CaptureRule(match="substring")).select(
        *LINE_COLUMNS, "is_match", "error_code"
    )


def stream_marker_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture each batch with a marker and the next batch, so that a trace spanning the boundary isn't truncated."""
    return with_carried_over(
        _run_capture_job(spark, data_dir, CaptureRule(carry_over=True))
    ).select(*LINE_COLUMNS, "carried_over")


def assemble_stack_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble console lines into log records with 13 stack trace fields."""
    job = TraceAssembler(spark, new_scratch_path(spark, "traces"))
    job.replay(_create_feed(data_dir, "console_lines"))
    return job.records().drop("arrived_at")


def stream_event_time_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signatures by event time rather than arrival time."""
    job = EventTimeSignatureCounter(spark, new_scratch_path(spark, "event-time"))
    job.replay(_create_feed(data_dir, "log_records"))
    return job.windows.read().select(
        "first_record_id", "window_end", *SIGNATURE_PREFIX_FIELDS, "message", "number"
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signatures after deduplicating redelivered and resent records."""
    job = ResendDeduplicator(spark, new_scratch_path(spark, "resends"))
    job.replay(_create_feed(data_dir, "log_records"))
    return job.signatures.read().drop(PERIOD_COL)


def stream_sliding_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent signatures in 120-second windows that slide every 30 seconds."""
    job = SlidingWindowSignatureCounter(spark, new_scratch_path(spark, "sliding"))
    job.replay(_create_feed(data_dir, "log_records"))
    return job.frequent().select(
        "window_end", "first_record_id", *SIGNATURE_PREFIX_FIELDS, "number"
    )


def stream_signature_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each signature's occurrences across batches, so that each incident produces one row."""
    job = SignatureSessionizer(spark, new_scratch_path(spark, "episodes"))
    job.replay(_create_feed(data_dir, "log_records"))
    return job.frequent().select(
        "first_record_id", *SIGNATURE_PREFIX_FIELDS, "started_at", "ended_at", "number"
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one alert per frequent signature every 30 minutes, with counts of the rows suppressed after it."""
    job = AlertCooldown(spark, new_scratch_path(spark, "cooldown"))
    job.replay(_create_feed(data_dir, "signature_rows"))
    return job.alerts()


def stream_new_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each stack trace that is not in the signature store."""
    job = NewTraceDetector(
        spark,
        new_scratch_path(spark, "new-traces"),
        read_input(spark, data_dir, "signature_rows"),
    )
    job.replay(_create_feed(data_dir, "log_records"))
    return job.reported.read().drop("trace", PERIOD_COL)


def stream_score_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming signatures against the saved centroids, with IDF weights and a threshold frozen from history."""
    ledger = read_input(spark, data_dir, "detector_ledger")
    history = mark_history(_read_signatures(spark, data_dir), ledger, OUTLIERS).where(
        "is_history"
    )
    model = train_outlier_model(
        history, Centres.of(read_input(spark, data_dir, "preset_centres"))
    )
    job = FrozenModelOutlierDetector(
        spark, new_scratch_path(spark, "scores"), model, ledger
    )
    job.replay(_create_feed(data_dir, "signature_rows"))
    return job.scores.read()


def stream_window_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each 300-second window of the signature stream, fitting a new model per window."""
    job = WindowedOutlierDetector(spark, new_scratch_path(spark, "window-outliers"))
    job.replay(_create_feed(data_dir, "signature_rows"))
    return job.scores.read().drop("batch_id")


def stream_update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each signature to a cluster, starting from the saved centroids and updating them hourly."""
    weights = TermWeights.fit(
        count_terms(tokenize(_read_signatures(spark, data_dir), []))
    )
    job = RunningCentroids(
        spark,
        new_scratch_path(spark, "centres"),
        weights,
        read_input(spark, data_dir, "preset_centres"),
    )
    job.replay(_create_feed(data_dir, "signature_rows"))
    return job.scores.read().drop(HOUR_COL)


def stream_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the IDF weights after each hour of the signature stream."""
    job = RunningTermWeights(spark, new_scratch_path(spark, "weights"))
    job.replay(_create_feed(data_dir, "signature_rows"))
    return job.snapshots.read().drop(HOUR_COL)


def _read_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "signature_rows", spread=True)


def _create_feed(data_dir: str, table: str) -> Feed:
    return Feed(input_path(data_dir, table))


def _run_capture_job(
    spark: SparkSession, data_dir: str, rule: CaptureRule
) -> DataFrame:
    source = input_path(data_dir, "console_lines")
    output_dir = new_scratch_path(spark, "monitor")
    job = run_monitor(
        spark,
        source,
        "replay",
        topics=None,
        readers=None,
        folder=output_dir,
        mode="replay",
        rule=rule,
    )
    return job.captured.read()
