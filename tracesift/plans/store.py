"""Queries on the signature store as a queue: backlog reporting, maintenance and the derived catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tracesift.jobs.catalog import Catalog
from tracesift.jobs.maintenance import backfill, compact, purge
from tracesift.operators.backlog import summarize_backlog
from tracesift.schema import SIGNATURE_FIELDS
from tracesift.session import new_scratch_path
from tracesift.sources.feeds import Feed
from tracesift.sources.inputs import input_path, read_input
from tracesift.sources.store import (
    SignatureStore,
    to_store_schema,
    open_csv_archive,
    open_signature_store,
)
from tracesift.streaming.loader import SignatureLoader
from tracesift.streaming.restart_drill import FailingLoader, run_restart_drill

SIGNATURE_ROW_COLUMNS = (
    "row_id",
    "batch_id",
    "date_time",
    "message",
    *SIGNATURE_FIELDS,
    "number",
)


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's unprocessed batches, with their frequent and rare row counts."""
    backlog = summarize_backlog(
        read_input(spark, data_dir, "signature_rows"),
        read_input(spark, data_dir, "detector_ledger"),
    )
    return backlog.select(
        "detector", "batch_id", "date_time", "signatures", "frequent_rows", "rare_rows"
    )


def signature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the signature store and its CSV archive from the archived records, and return the stored rows."""
    output_dir = new_scratch_path(spark, "backfill")
    store = open_signature_store(spark, output_dir)
    csv_archive = open_csv_archive(spark, output_dir)
    backfill(
        read_input(spark, data_dir, "log_records", spread=True), [store, csv_archive]
    )
    return store.read().select(
        "row_id", "date_time", "message", *SIGNATURE_FIELDS, "number"
    )


def purge_consumed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge batches consumed by both detectors from a copy of the store; return per-batch counts before and after."""
    signatures = read_input(spark, data_dir, "signature_rows")
    store = SignatureStore(spark, new_scratch_path(spark, "purge"))
    store.append_rows("loaded", to_store_schema(signatures))
    purge(store, read_input(spark, data_dir, "detector_ledger"))
    counts_before = signatures.groupBy("batch_id").agg(count("*").alias("rows_before"))
    counts_after = (
        store.read()
        .groupBy("batch_id")
        .agg(count("*").alias("rows_after"), F.sum("number").alias("number_after"))
    )
    return counts_before.join(counts_after, "batch_id", "left").fillna(0)


def open_signature_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store directory as plain Parquet after several appends (one of them retried) and a purge."""
    job = SignatureLoader(spark, new_scratch_path(spark, "open-store"))
    run_restart_drill(
        FailingLoader(spark, job.folder),
        job,
        Feed(input_path(data_dir, "signature_rows")),
        parts=3,
    )
    purge(job.store, read_input(spark, data_dir, "detector_ledger"))
    # Spark cannot infer a schema from an empty directory.
    stored_rows = (
        spark.read.parquet(job.store.path) if job.store.keys() else job.store.empty()
    )
    return stored_rows.select(*SIGNATURE_ROW_COLUMNS)


def compact_signature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the store that has separate files per batch, and return the deduplicated rows."""
    signatures = to_store_schema(read_input(spark, data_dir, "signature_rows"))
    store = SignatureStore(spark, new_scratch_path(spark, "compaction"))
    store.append_rows("loaded", signatures)
    compact(store)
    return store.read().select(*SIGNATURE_ROW_COLUMNS)


def signature_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from the signature store, upsert each day's records, and return the result."""
    catalog = Catalog(spark, new_scratch_path(spark, "catalog"))
    catalog.start_from(read_input(spark, data_dir, "signature_rows"))
    catalog.merge_days(read_input(spark, data_dir, "log_records"))
    return catalog.read()
