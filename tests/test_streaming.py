"""Streaming jobs produce the same results regardless of row order, micro-batch boundaries and restarts."""

from collections import Counter
from pathlib import Path

import pytest

from tests import brute_force as brute
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
    collect_as_dicts,
)
from tests.made_up import (
    deliver,
    create_input_df,
    make_console_line,
    make_message,
    make_record,
    make_signature_row,
)
from tests.stops import get_file_mtimes, crash_before_commit
from tracesift.jobs.outliers import train_outlier_model
from tracesift.operators.backlog import mark_history
from tracesift.operators.capture import CaptureRule, with_carried_over
from tracesift.operators.centres import Centres
from tracesift.operators.features import fit_tfidf
from tracesift.plans import streams, streams_sql
from tracesift.schema import SIGNATURE_PREFIX_FIELDS
from tracesift.session import overridden
from tracesift.sources.feeds import Feed
from tracesift.sources.inputs import input_path, read_input
from tracesift.streaming.cooldown import AlertCooldown
from tracesift.streaming.learning import RunningCentroids, RunningTermWeights
from tracesift.streaming.monitor import Monitor, run_monitor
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


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def rough_replay(spark, awkward_dir):
    """Replay a table in three shuffled chunks, restarting the job for each and crashing before a commit in the second."""

    def replay(job_factory, table: str, crash_at: str):
        job = job_factory()
        chunks = Feed(input_path(awkward_dir, table)).in_parts(
            spark, job.input_schema, 3, f"{job.folder}/inbox"
        )
        job_factory().catch_up(next(chunks))
        second_chunk = next(chunks)
        with crash_before_commit(crash_at):
            job_factory().catch_up(second_chunk)
        job.replay(next(chunks))
        return job

    return replay


def test_feed_reads_table_partitioned_by_topic(spark, folder, inbox):
    lines = [
        make_console_line(1, 0, "EXP-"),
        make_console_line(2, 1, "elsewhere", topic="job"),
    ]
    create_input_df(spark, "console_lines", lines).write.partitionBy("topic").parquet(
        str(inbox)
    )
    job = run_monitor(spark, str(inbox), "ops", "web", None, folder, "replay")
    assert_rows_equal(job.captured.read().select("line_id", "topic"), [(1, "web")])


def test_live_monitor_captures_only_micro_batches_with_marker(spark, folder, inbox):
    deliver(
        inbox,
        "console_lines",
        [make_console_line(1, 0, "EXP-42 failed"), make_console_line(2, 0, "fine")],
    )
    deliver(
        inbox,
        "console_lines",
        [make_console_line(3, 0, "before"), make_console_line(4, 9999, "EXP-")],
    )
    job = Monitor(spark, folder, by_clock=True)
    job.catch_up(Feed(str(inbox), per_trigger=1))
    assert_rows_equal(job.text.read(), [("before",), ("EXP-",)])


def test_monitor(spark, folder, awkward_dir, rough_replay):
    job = rough_replay(
        lambda: Monitor(spark, folder, CaptureRule(match="substring")),
        "console_lines",
        crash_at="text",
    )
    captured_df = job.captured.read().select(
        *streams.LINE_COLUMNS, "is_match", "error_code"
    )
    assert_matches_sql(captured_df, streams_sql.MATCHING_BATCH_LINES, awkward_dir)
    for table, lines in (
        (job.text, collect_as_dicts(captured_df)),
        (job.matches, collect_as_dicts(captured_df.where("is_match"))),
    ):
        expected = Counter(
            part for line in lines for part in (line["line_text"] or "").split("\n")
        )
        assert (
            Counter(row["line_text"] for row in collect_as_dicts(table.read()))
            == expected
        )


def test_monitor_with_carry_over(spark, folder, awkward_dir, rough_replay, monkeypatch):
    monkeypatch.setattr("tracesift.streaming.monitor.BATCHES_PER_PERIOD", 7)
    job = rough_replay(
        lambda: Monitor(spark, folder, CaptureRule(carry_over=True)),
        "console_lines",
        crash_at="seen",
    )
    captured_df = with_carried_over(job.captured.read()).select(
        *streams.LINE_COLUMNS, "carried_over"
    )
    assert_matches_sql(captured_df, streams_sql.MARKED_AND_FOLLOWING_LINES, awkward_dir)
    marked_df = captured_df.where("NOT carried_over").drop("carried_over")
    assert_matches_sql(marked_df, streams_sql.MARKED_BATCH_LINES, awkward_dir)


def test_monitor_preserves_marker_state_and_existing_files_across_restarts(
    spark, folder, inbox
):
    def catch_up(*lines):
        deliver(inbox, "console_lines", lines)
        return run_monitor(
            spark,
            str(inbox),
            "ops",
            "web",
            2,
            folder,
            "catch-up",
            CaptureRule(carry_over=True),
        )

    job = catch_up(
        make_console_line(1, 0, "EXP-42 failed"),
        make_console_line(2, 1, "EXP-", topic="other"),
        make_console_line(3, 2, "before"),
    )
    assert not Path(job.text.path).exists()
    catch_up(make_console_line(4, 3, "EXP-"), make_console_line(5, 4, "after"))
    mtimes_before = get_file_mtimes(Path(job.text.path))
    catch_up(make_console_line(6, 6, "too far"), make_console_line(7, 5, "late"))
    captured_df = with_carried_over(job.captured.read()).select(
        "line_id", "carried_over"
    )
    assert_rows_equal(captured_df, [(3, False), (4, False), (5, True), (7, True)])
    assert mtimes_before.items() < get_file_mtimes(Path(job.text.path)).items()


def test_trace_assembler(spark, folder, awkward_dir, rough_replay):
    job = rough_replay(
        lambda: TraceAssembler(spark, folder), "console_lines", crash_at="open"
    )
    assert_matches_sql(
        job.records().drop("arrived_at"), streams_sql.ASSEMBLED_RECORDS, awkward_dir
    )


def test_event_time_signatures(spark, folder, awkward_dir, rough_replay):
    job = rough_replay(
        lambda: EventTimeSignatureCounter(spark, folder),
        "log_records",
        crash_at="windows",
    )
    windows_df = job.windows.read().select(
        "first_record_id", "window_end", *SIGNATURE_PREFIX_FIELDS, "message", "number"
    )
    assert_matches_sql(windows_df, streams_sql.EVENT_TIME_COUNTS, awkward_dir)
    rejected_sql = """
        SELECT record_id, CASE WHEN logged_at IS NULL THEN 'no_clock'
                               WHEN logged_at < arrived_at - INTERVAL 10 MINUTES THEN 'late'
                               WHEN logged_at > arrived_at + INTERVAL 10 MINUTES THEN 'early' END AS reason
        FROM log_records WHERE reason IS NOT NULL"""
    assert_matches_sql(
        job.rejected.read().select("record_id", "reason"), rejected_sql, awkward_dir
    )


def test_sliding_windows(spark, folder, awkward_dir, rough_replay):
    job = rough_replay(
        lambda: SlidingWindowSignatureCounter(spark, folder),
        "log_records",
        crash_at="windows",
    )
    windows_df = job.frequent().select(
        "window_end", "first_record_id", *SIGNATURE_PREFIX_FIELDS, "number"
    )
    assert_matches_sql(windows_df, streams_sql.SLIDING_FREQUENT, awkward_dir)


def test_signature_sessionizer(spark, folder, awkward_dir, rough_replay):
    job = rough_replay(
        lambda: SignatureSessionizer(spark, folder), "log_records", crash_at="episodes"
    )
    sessions_df = job.frequent().select(
        "first_record_id", *SIGNATURE_PREFIX_FIELDS, "started_at", "ended_at", "number"
    )
    assert_matches_sql(sessions_df, streams_sql.EPISODES, awkward_dir)


def test_resend_deduplicator(spark, folder, awkward_dir, rough_replay):
    job = rough_replay(
        lambda: ResendDeduplicator(spark, folder), "log_records", crash_at="signatures"
    )
    assert_matches_sql(
        job.signatures.read().drop("period"),
        streams_sql.COUNTS_WITHOUT_RESENDS,
        awkward_dir,
    )


def test_record_redelivery_is_idempotent(spark, folder, inbox):
    records = [
        make_record(1, 0),
        make_record(2, 9000),
        make_record(3, 9200),
        make_record(4, 9400),
    ]
    job = ResendDeduplicator(spark, folder)
    for _ in range(2):
        deliver(inbox, "log_records", records)
        job.catch_up(Feed(str(inbox)))
    job.finish()
    assert_rows_equal(
        job.signatures.read().select("first_record_id", "kept_records"),
        [(1, 1), (2, 1), (3, 1), (4, 1)],
    )


def test_alert_cooldown(spark, folder, awkward_dir, rough_replay):
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        job = rough_replay(
            lambda: AlertCooldown(spark, folder), "signature_rows", crash_at="outbox"
        )
    assert_matches_sql(job.alerts(), streams_sql.ALERTS_AFTER_COOLDOWN, awkward_dir)
    queued_counts = Counter(
        row["row_id"] for row in collect_as_dicts(job.outbox.read())
    )
    assert (
        set(queued_counts.values()) == {1}
        and {row["row_id"] for row in collect_as_dicts(job.alerts())}
        <= queued_counts.keys()
    )


def test_in_order_rows_queue_only_unsuppressed_alerts(spark, folder, inbox):
    job = AlertCooldown(spark, folder)
    for batches in ([10, 20], [24, 25], [39, 40, 41, 70]):
        deliver(
            inbox,
            "signature_rows",
            [make_signature_row(batch, batch, 3) for batch in batches],
        )
        job.catch_up(Feed(str(inbox)))
    assert_rows_equal(
        job.alerts().select("row_id", "held_rows"), [(10, 2), (25, 1), (40, 1), (70, 0)]
    )
    assert_dataframes_equal(job.outbox.read().select("row_id"), job.alerts())


def test_new_traces(spark, folder, awkward_dir, rough_replay):
    history_df = read_input(spark, awkward_dir, "signature_rows")
    job = rough_replay(
        lambda: NewTraceDetector(spark, folder, history_df),
        "log_records",
        crash_at="reported",
    )
    assert_matches_sql(
        job.reported.read().drop("trace", "period"),
        streams_sql.FIRST_OF_NEW_TRACES,
        awkward_dir,
    )


def test_frozen_model_outliers(spark, folder, awkward_dir, rough_replay):
    ledger_df = read_input(spark, awkward_dir, "detector_ledger")
    history_df = mark_history(
        read_input(spark, awkward_dir, "signature_rows"), ledger_df, "outliers"
    ).where("is_history")
    model = train_outlier_model(
        history_df, Centres.of(read_input(spark, awkward_dir, "preset_centres"))
    )
    job = rough_replay(
        lambda: FrozenModelOutlierDetector(spark, folder, model, ledger_df),
        "signature_rows",
        crash_at="scores",
    )
    assert_matches_sql(
        job.scores.read(), streams_sql.SCORES_AGAINST_HISTORY, awkward_dir
    )
    assert_dataframes_equal(
        job.outbox.read().select("row_id"), job.scores.read().where("is_outlier")
    )


def test_window_outliers(spark, folder, awkward_dir, rough_replay):
    job = rough_replay(
        lambda: WindowedOutlierDetector(spark, folder),
        "signature_rows",
        crash_at="scores",
    )
    assert_dataframes_equal(
        streams.stream_window_outliers(spark, awkward_dir), job.scores.read()
    )
    queued_counts = Counter(
        row["row_id"] for row in collect_as_dicts(job.outbox.read())
    )
    outlier_ids = {
        row["row_id"] for row in collect_as_dicts(job.scores.read().where("is_outlier"))
    }
    assert set(queued_counts.values()) == {1} and outlier_ids <= queued_counts.keys()


def test_window_alerts_only_after_later_window_starts(spark, folder, inbox):
    job = WindowedOutlierDetector(spark, folder, clusters=1, count=1)
    inliers = [make_signature_row(row_id, message="usual") for row_id in range(3)]
    for rows in (
        [*inliers, make_signature_row(3, message="odd")],
        [
            make_signature_row(4, 1, message="far more strange"),
            make_signature_row(5, 9),
        ],
    ):
        deliver(inbox, "signature_rows", rows)
        job.catch_up(Feed(str(inbox)))
    assert_rows_equal(job.outbox.read().select("row_id"), [(4,)])
    job.finish()
    assert_dataframes_equal(
        job.outbox.read().select("row_id", "window_end"),
        job.scores.read().where("is_outlier"),
    )


def test_running_centroids(spark, folder, awkward_dir, rough_replay):
    _, weights = fit_tfidf(read_input(spark, awkward_dir, "signature_rows"), [])
    initial_centroids_df = read_input(spark, awkward_dir, "preset_centres")
    job = rough_replay(
        lambda: RunningCentroids(spark, folder, weights, initial_centroids_df),
        "signature_rows",
        crash_at="snapshots",
    )
    expected = brute.compute_streaming_kmeans_scores(awkward_dir)
    assert_rows_equal(job.scores.read().drop("hour"), expected)
    snapshots = collect_as_dicts(job.snapshots.read())
    last_hour = max(row["hour"] for row in snapshots)
    cluster_sizes = {
        row["cluster_id"]: row["members"] - 1
        for row in snapshots
        if row["hour"] == last_hour
    }
    assert Counter(cluster_sizes) == Counter(
        cluster_id for _, cluster_id, _ in expected
    )


def test_running_term_weights_handle_out_of_order_rows(
    spark, folder, inbox, awkward_dir
):
    rows = brute.read_rows(awkward_dir, "signature_rows")
    job = RunningTermWeights(spark, folder)
    late_rows = [row for row in rows if row["batch_id"] > 40 and row["row_id"] % 2]
    for chunk in (
        [row for row in rows[::2] if row not in late_rows],
        [make_signature_row(-99, message=None)],
        late_rows,
    ):
        deliver(inbox, "signature_rows", chunk)
        job.catch_up(Feed(str(inbox)))
    deliver(
        inbox, "signature_rows", [row for row in rows[1::2] if row not in late_rows]
    )
    with crash_before_commit("snapshots"):
        job.catch_up(Feed(str(inbox)))
    job.catch_up(Feed(str(inbox)))
    assert_matches_sql(
        job.snapshots.read().drop("hour"), streams_sql.HOURLY_TERM_WEIGHTS, awkward_dir
    )
