"""The signature store: a queue written by the aggregator and read by both detectors."""

import json
from collections.abc import Collection
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from tracesift.schema import SIGNATURE_ROWS_SCHEMA, STORED_SIGNATURES_SCHEMA
from tracesift.sources.files import HadoopFileSystem
from tracesift.sources.formats import CSV, PARQUET, FileFormat
from tracesift.sources.tables import PartitionedTable, unique_write_name

LAST_BATCH_COL = "last_batch"

# Batches per partition for bulk writes, to avoid creating a small file per batch.
BULK_BATCHES = 30


class SignatureStore(PartitionedTable):
    """Signature table partitioned by `last_batch`, the highest ID among the whole batches in each partition.

    Each streaming batch gets its own partition so that it can be removed independently. Compaction merges partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        super().__init__(
            spark,
            path,
            f"{STORED_SIGNATURES_SCHEMA}, {LAST_BATCH_COL} bigint",
            LAST_BATCH_COL,
            file_format,
        )

    def append_rows(self, write_name: str, df: DataFrame) -> None:
        """Append `df` with one partition per batch. Idempotent per `write_name`."""
        self.append(write_name, _with_per_batch_partition_key(df))

    def read_batches(
        self, batch_ids: Collection[int], *, whole_partitions: bool = False
    ) -> DataFrame | None:
        """Read the given batches, or return None if partition pruning leaves nothing to read.

        If `whole_partitions` is set, return all rows from the partitions that may contain these batches.
        """
        min_batch_id = min(batch_ids)
        candidate_keys = [key for key in self.keys() if key >= min_batch_id]
        if not candidate_keys:
            return None
        df = self.read(candidate_keys)
        return df if whole_partitions else df.where(_batch_id_in(batch_ids))

    def replace_batches(
        self,
        write_name: str,
        df: DataFrame,
        batch_ids: Collection[int],
        batches_per_partition: int = 1,
    ) -> None:
        """Overwrite the batches in `batch_ids` with `df`. Idempotent per `write_name`.

        Each new partition contains at most `batches_per_partition` batches.
        """
        if not batch_ids or self.has(write_name):
            return
        existing_df, affected_keys, output_ids = (
            self.read_batches(batch_ids, whole_partitions=True),
            set(),
            set(batch_ids),
        )
        if existing_df is not None:
            existing_batches = _collect_distinct_batches(
                existing_df, LAST_BATCH_COL, "batch_id"
            )
            affected_keys = {
                key for key, batch in existing_batches if batch in output_ids
            }
            retained_batches = [
                (key, batch)
                for key, batch in existing_batches
                if key in affected_keys and batch not in output_ids
            ]
            if retained_batches:
                retained_df = self.read({key for key, _ in retained_batches}).where(
                    ~_batch_id_in(batch_ids)
                )
                output_ids.update(batch for _, batch in retained_batches)
                df = df.unionByName(retained_df, allowMissingColumns=True)
        last_batch_ids = [
            group[-1]
            for group in batched(sorted(output_ids), batches_per_partition)
            for _ in group
        ]
        partition_lookup_df = self.spark.createDataFrame(
            pa.table({"batch_id": sorted(output_ids), LAST_BATCH_COL: last_batch_ids})
        )
        self.replace(
            write_name,
            df.drop(LAST_BATCH_COL).join(broadcast(partition_lookup_df), "batch_id"),
            affected_keys,
        )

    def note_batches(self, write_name: str, batch_ids: Collection[int]) -> None:
        """Record `batch_ids` next to the manifest of a completed write, unless they are already recorded."""
        if not self._files.exists(self._note(write_name)):
            staging_path = f"{self._work}/staging/{unique_write_name('batches')}"
            self._files.write_text(staging_path, json.dumps(sorted(batch_ids)))
            self._files.rename(staging_path, self._note(write_name))

    def noted_batches(self, write_name: str) -> list[int]:
        """Return the batch IDs that `note_batches` recorded for `write_name`, or an empty list."""
        return (
            json.loads(self._files.read_text(self._note(write_name)))
            if self._files.exists(self._note(write_name))
            else []
        )

    def _note(self, write_name: str) -> str:
        return f"{self._work}/history/{write_name}/batches.json"


def _batch_id_in(batch_ids: Collection[int]) -> Column:
    return expr(f"batch_id IN ({', '.join(map(str, batch_ids))})")


def _collect_distinct_batches(df: DataFrame, *batch_columns: str) -> list[Row]:
    """Collect distinct batches to the driver. Like the partition count, the batch count is bounded by elapsed time."""
    return df.select(*batch_columns).distinct().collect()


def _with_per_batch_partition_key(df: DataFrame) -> DataFrame:
    return df.withColumn(LAST_BATCH_COL, col("batch_id"))


def open_signature_store(spark: SparkSession, base_dir: str) -> SignatureStore:
    """Open the signature store under `base_dir`, a directory shared by the jobs."""
    return SignatureStore(spark, f"{base_dir}/signatures")


def open_csv_archive(spark: SparkSession, base_dir: str) -> SignatureStore:
    """Open the headerless CSV archive of the signature rows. Unlike the store, it is never purged or compacted."""
    return SignatureStore(spark, f"{base_dir}/signatures_csv", CSV)


def to_store_schema(signatures_df: DataFrame) -> DataFrame:
    """Add a constant `item_no` to complete the store's composite key. `row_id` must already be unique."""
    return signatures_df.withColumn("item_no", lit(0))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the currently committed rows at `path`, either a `SignatureStore` or plain Parquet from another writer.

    The aggregator creates the directory with its first batch, so a missing directory is treated as an empty queue.
    """
    store = SignatureStore(spark, path)
    if store.keys() or not HadoopFileSystem(spark, path).exists(path):
        return store.read()
    return _with_per_batch_partition_key(
        to_store_schema(spark.read.schema(SIGNATURE_ROWS_SCHEMA).parquet(path))
    )
