"""Signature store maintenance: backfill batches from the archive, purge consumed batches, and compact small files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    size,
)

from tracesift.operators.backlog import DETECTORS, get_fully_consumed_batches
from tracesift.operators.lookups import Lookup
from tracesift.operators.ranking import running_totals
from tracesift.operators.signatures import (
    aggregate_signatures,
    deduplicate_signatures,
    with_batch_id,
)
from tracesift.schema import ROW_KEY
from tracesift.session import (
    run_concurrently,
    materialize_with_metric,
    use_small_splits,
)
from tracesift.sources.files import HadoopFileSystem
from tracesift.sources.inputs import get_input_bytes
from tracesift.sources.store import BULK_BATCHES, LAST_BATCH_COL, SignatureStore
from tracesift.sources.tables import unique_write_name

COMPACTED_FILE_ROWS = 2_000_000
# Approximate maximum rows sorted and written per task, so a full partition consists of a few files.
SORTED_ROWS = 500_000


def backfill(
    records: DataFrame,
    stores: Sequence[SignatureStore],
    record_id_col: str = "record_id",
) -> None:
    """Idempotently rebuild the batches covered by `records` in each store, leaving other batches unchanged.

    An existing `batch_id` column, as in records from the aggregator's archive, is preserved.
    """
    batched_records = (
        records if "batch_id" in records.columns else with_batch_id(records)
    )
    write_name = unique_write_name("backfill")
    with use_small_splits(records.sparkSession, get_input_bytes(records)):
        signatures, batch_ids = materialize_with_metric(
            aggregate_signatures(batched_records, record_id_col),
            collect_set("batch_id"),
        )
        writes = (
            partial(
                store.replace_batches, write_name, signatures, batch_ids, BULK_BATCHES
            )
            for store in stores
        )
        run_concurrently(records.sparkSession, *writes)


def purge(
    store: SignatureStore,
    ledger_entries: DataFrame,
    detectors: Sequence[str] = DETECTORS,
) -> None:
    """Remove batches consumed by every detector. Unconsumed batches are kept, including any that arrive mid-purge.

    Rows are rewritten only if compaction or backfill has put consumed and unconsumed batches in the same partition.
    """
    signatures = store.read()
    consumed_batches = get_fully_consumed_batches(
        signatures, ledger_entries, detectors
    ).selectExpr("batch_id", "batch_id AS finished")
    batches = (
        signatures.select(LAST_BATCH_COL, "batch_id")
        .distinct()
        .join(consumed_batches, "batch_id", "left")
    )
    is_fully_consumed = bool_and(col("finished").isNotNull()).alias("is_whole")
    partitions = batches.groupBy(LAST_BATCH_COL).agg(
        is_fully_consumed, collect_list("finished").alias("finished")
    )
    partitions = partitions.where(size("finished") > 0).collect()
    store.retire(
        [partition[LAST_BATCH_COL] for partition in partitions if partition.is_whole],
        signatures,
    )
    batch_ids_to_delete = [
        batch_id
        for partition in partitions
        if not partition.is_whole
        for batch_id in partition.finished
    ]
    store.replace_batches(
        unique_write_name("purge"), store.empty(), batch_ids_to_delete
    )


def compact(store: SignatureStore, file_rows: int = COMPACTED_FILE_ROWS) -> None:
    """Compact the store's batches into partitions of about `file_rows` rows, dropping duplicates from retried appends.

    Readers see the old files until the new ones are complete.
    """
    partition_keys = store.keys()
    if not partition_keys:
        return
    fs = HadoopFileSystem(store.spark, store.path)
    with use_small_splits(
        store.spark, fs.size(store.path) if fs.exists(store.path) else 0
    ):
        signatures, row_count = materialize_with_metric(
            deduplicate_signatures(store.read(partition_keys).drop(LAST_BATCH_COL)),
            count("*"),
        )
    batch_sizes = signatures.groupBy("batch_id").agg(
        count("*").alias("rows"), lit(0).alias("store")
    )
    partition_window = Window.partitionBy(expr(f"(rows_so_far - rows) DIV {file_rows}"))
    cumulative_sizes = running_totals(batch_sizes, ["store"], ["batch_id"], ["rows"])
    batch_to_partition = cumulative_sizes.select(
        "batch_id", F.max("batch_id").over(partition_window).alias(LAST_BATCH_COL)
    )
    with_partition_key = Lookup(batch_to_partition, ["batch_id"]).join(signatures)
    sort_cols = [LAST_BATCH_COL, "batch_id", *ROW_KEY]
    sorted_signatures = with_partition_key.repartitionByRange(
        row_count // min(file_rows, SORTED_ROWS) + 1, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    store.replace(
        unique_write_name("compact"), sorted_signatures, partition_keys, arranged=True
    )
