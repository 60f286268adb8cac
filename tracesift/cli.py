"""The command line: `python -m tracesift <command> ...`, or the same arguments after a script given to spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tracesift import defaults
from tracesift.jobs.detector import Detector
from tracesift.jobs.digest import DigestJob, DigestPolicy
from tracesift.jobs.maintenance import backfill, compact, purge
from tracesift.jobs.outliers import OutlierJob
from tracesift.operators.capture import CaptureRule
from tracesift.plans import (
    digests,
    features,
    fitting,
    ingest,
    reports,
    scoring,
    store,
    streams,
)
from tracesift.schema import ALERT_ENDPOINTS_SCHEMA, LOG_RECORDS_SCHEMA
from tracesift.session import build_session
from tracesift.sources.ledger import Ledger
from tracesift.sources.store import open_csv_archive, open_signature_store
from tracesift.sources.tables import list_retired_dirs
from tracesift.streaming.aggregator import Aggregator, run_aggregator
from tracesift.streaming.monitor import run_monitor

Arguments = argparse.Namespace

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, store, digests, features, scoring, fitting, reports, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _aggregate(spark: SparkSession, args: Arguments) -> None:
    """Collapse a stream of JSON logs into signatures, and archive both."""
    extras = {"all_fields": args.all_fields, "preview_rows": args.preview_rows}
    run_aggregator(
        spark, args.source, args.topics, args.folder, args.mode, args.batch, **extras
    )


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Save the batches of a console stream that hold the error marker."""
    rule = CaptureRule(args.marker, args.match, args.carry_over)
    run_monitor(
        spark,
        args.source,
        args.group,
        args.topics,
        args.readers,
        args.folder,
        args.mode,
        rule,
        args.batch,
    )


def _digest(spark: SparkSession, args: Arguments) -> None:
    """Queue an email digest of the pending signatures."""
    policy = DigestPolicy(
        args.per,
        args.min_repeats,
        args.max_listed,
        args.max_clusters,
        args.seed,
        args.skip_nulls,
    )
    _run_detector(DigestJob(spark, args.folder, policy), args)


def _outliers(spark: SparkSession, args: Arguments) -> None:
    """Queue an SMS alert on the most unusual pending signatures."""
    settings = {
        name: getattr(args, name)
        for name in ("clusters", "count", "seed", "skip_nulls")
    }
    _run_detector(OutlierJob(spark, args.folder, **settings), args)


def _run_detector(job: Detector, args: Arguments) -> None:
    endpoints = job.spark.read.schema(ALERT_ENDPOINTS_SCHEMA).parquet(args.endpoints)
    run_id = job.run(
        args.store or open_signature_store(job.spark, args.folder).path, endpoints
    )
    print(f"Queued {run_id} in {job.outbox.path}" if run_id else "Nothing is pending.")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild batches of the signature store and its CSV copy from archived records."""
    stores = [
        open_signature_store(spark, args.folder),
        open_csv_archive(spark, args.folder),
    ]
    if args.records:
        backfill(spark.read.schema(LOG_RECORDS_SCHEMA).parquet(args.records), stores)
    else:
        backfill(Aggregator(spark, args.folder).archive.read(), stores, "message_id")


def _purge(spark: SparkSession, args: Arguments) -> None:
    """Take the batches that both detectors have finished out of the signature store."""
    purge(
        open_signature_store(spark, args.folder),
        Ledger(spark, f"{args.folder}/ledger").entries(),
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the signature store as a few large files, without repeated rows."""
    compact(open_signature_store(spark, args.folder))


def _retired(spark: SparkSession, args: Arguments) -> None:
    """List the folders that the tables in a job's folder no longer use, for a retention policy to clear."""
    for folder in list_retired_dirs(spark, args.folder):
        print(folder)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = QUERIES[args.name](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tracesift", description="Reduce error logs to a short list worth reading."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, folder_help: str = "the folder that the jobs share"
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.add_argument("folder", help=folder_help)
        added.set_defaults(action=action)
        return added

    aggregate = command(_aggregate)
    monitor = command(_monitor)
    for stream, batch in (
        (aggregate, defaults.AGGREGATE_BATCH_INTERVAL),
        (monitor, defaults.MONITOR_BATCH_INTERVAL),
    ):
        stream.add_argument(
            "--source",
            required=True,
            help="kafka://host:port[,host:port...], or a Parquet path",
        )
        stream.add_argument("--topics", help="comma-separated topics")
        stream.add_argument(
            "--mode", choices=["live", "catch-up", "replay"], default="live"
        )
        stream.add_argument(
            "--batch",
            type=_seconds,
            default=batch,
            metavar="SECONDS",
            help="the length of a batch",
        )
    aggregate.add_argument(
        "--all-fields",
        action="store_true",
        help="also archive each whole record as JSON",
    )
    aggregate.add_argument(
        "--preview-rows",
        type=int,
        default=0,
        help="list this many records and signatures a batch",
    )
    monitor.add_argument("--group", default="monitor", help="the consumer group")
    monitor.add_argument(
        "--readers", type=int, help="the least number of tasks that read a batch"
    )
    monitor.add_argument("--marker", default=defaults.ERROR_MARKER)
    monitor.add_argument("--match", choices=["line", "substring"], default="line")
    monitor.add_argument(
        "--carry-over",
        action="store_true",
        help="also save the batch after a marked one",
    )

    digest = command(_digest)
    outliers = command(_outliers)
    for detector in (digest, outliers):
        detector.add_argument(
            "--endpoints",
            required=True,
            help="a Parquet table of protocols and endpoints",
        )
        detector.add_argument(
            "--store", help="where the signatures are, if not in the shared folder"
        )
        detector.add_argument("--seed", type=int, default=defaults.SEED)
        detector.add_argument(
            "--skip-nulls",
            action="store_true",
            help="leave null fields out of a row's text",
        )
    digest.add_argument(
        "--per",
        choices=["run", "hour", "batch"],
        default="run",
        help="what one digest covers",
    )
    digest.add_argument("--min-repeats", type=int, default=defaults.MIN_REPEATS)
    digest.add_argument(
        "--max-listed", type=int, help="list only this many frequent signatures"
    )
    digest.add_argument(
        "--max-clusters", type=int, help="report at most this many representatives"
    )
    outliers.add_argument("--clusters", type=int, default=defaults.OUTLIER_CLUSTERS)
    outliers.add_argument(
        "--count",
        type=int,
        default=defaults.OUTLIER_COUNT,
        help="rows to flag, before ties",
    )

    command(_backfill).add_argument(
        "--records", help="a Parquet table to use instead of the CSV archive"
    )
    for upkeep in (_purge, _compact, _retired):
        command(upkeep)

    query = command(_query, "the folder of input tables")
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.action(SparkSession.getActiveSession() or build_session(), args)
