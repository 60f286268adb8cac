"""Plain Parquet, CSV or text tables with idempotent writes.

Spark may replay a micro-batch, and any job may fail between writes. Each write is therefore named, staged in the
`_work` directory next to the table, and committed by renaming. The table directory contains only live data in a
Hive-style layout, so any reader can open it. This requires a file system with atomic directory renames.
Nothing is ever deleted: obsolete data is retained under `_work`.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cached_property, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StringType, StructType

from tracesift.session import materialize_with_metric, set_default_conf
from tracesift.sources.files import HadoopFileSystem
from tracesift.sources.formats import PARQUET, FileFormat

WORK_DIR = "_work"

PartitionValue = int | str


def unique_write_name(prefix: str) -> str:
    """Generate a unique write name. Retries are not deduplicated, so the write must be safe to repeat."""
    return f"{prefix}-{uuid.uuid4().hex}"


def list_retired_dirs(spark: SparkSession, base_dir: str) -> list[str]:
    """List the directories holding retired partitions and completed write manifests for the tables in `base_dir`.

    A retention policy may delete those that predate all active readers and all writes that could be retried.
    """
    fs = HadoopFileSystem(spark, base_dir)
    history_dirs = [
        f"{base_dir}/{WORK_DIR}/{table}/history"
        for table in fs.names(f"{base_dir}/{WORK_DIR}")
    ]
    return [
        f"{history_dir}/{name}"
        for history_dir in history_dirs
        for name in fs.names(history_dir)
    ]


class _BaseTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        parent, separator, table_name = self.path.rpartition("/")
        self._work = f"{parent}{separator}{WORK_DIR}/{table_name}"
        self._ddl = schema
        self._format = file_format
        self._files = HadoopFileSystem(spark, path)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._ddl)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame that lets Catalyst prune downstream operations."""
        return self._load([]).limit(0)

    def _stage(self, df: DataFrame, *partition_by: str) -> str:
        """Write `df` to the `rows` subdirectory of a new staging directory, and return the staging directory."""
        staging_dir = f"{self._work}/staging/{uuid.uuid4().hex}"
        writer = df.selectExpr(*self.schema.names).write.partitionBy(*partition_by)
        writer.save(
            f"{staging_dir}/rows", self._format.name, **self._format.write_options
        )
        return staging_dir

    def _load(self, paths: Sequence[str], **options: str | bool) -> DataFrame:
        reader = self.spark.read.format(self._format.name).schema(self._ddl)
        return reader.load(
            list(paths), **self._format.read_options, **options
        ).selectExpr(*self.schema.names)


class AppendOnlyTable(_BaseTable):
    """An append-only table with one `write=<name>` subdirectory per write."""

    def has(self, write_name: str) -> bool:
        return self._files.exists(self._folder(write_name))

    def write(self, write_name: str, df: DataFrame) -> None:
        """Append `df` atomically. Idempotent per `write_name`."""
        if not self.has(write_name):
            self._files.rename(f"{self._stage(df)}/rows", self._folder(write_name))

    def write_if_any(self, write_name: str, df: DataFrame) -> None:
        """Like `write`, but a no-op if `df` is empty."""
        if not self.has(write_name) and not df.isEmpty():
            self.write(write_name, df)

    def read(self, write_name: str | None = None) -> DataFrame:
        """Read a snapshot of one write or of the whole table. Later writes do not affect the result."""
        path = self.path if write_name is None else self._folder(write_name)
        return (
            self._load([path], recursiveFileLookup=True)
            if self._files.exists(path)
            else self.empty()
        )

    def _folder(self, write_name: str) -> str:
        return f"{self.path}/write={quote(write_name, safe='')}"


class PartitionedTable(_BaseTable):
    """A table partitioned by the column `key`, whose partitions can be overwritten or retired (soft-deleted).

    A write is committed once it is renamed into `pending`. Its partitions are then moved into the table one by one.
    If this is interrupted, `read` still sees them, and the next write to any of them completes the move. Concurrent
    writes to the same partition are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, path, schema, file_format)
        self.key = key
        # Spark would otherwise start one task per partition just to list the files.
        cores = spark.sparkContext.defaultParallelism
        set_default_conf(
            spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
        )

    def has(self, write_name: str) -> bool:
        """Return whether `write_name` is committed, completing the write first if it was interrupted."""
        if self._files.exists(f"{self._work}/pending/{write_name}"):
            self._complete(write_name)
        return self._files.exists(f"{self._work}/history/{write_name}")

    def keys(self) -> list[PartitionValue]:
        return sorted(self._partitions())

    def read(self, keys: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the partitions in `keys`, or all partitions by default."""
        if keys is None and self._files.exists(self.path) and not self._pending():
            return self._load([self.path])
        partitions = self._partitions()
        paths_by_parent = {}
        for key in partitions.keys() if keys is None else partitions.keys() & set(keys):
            paths_by_parent.setdefault(partitions[key].rpartition("/")[0], []).append(
                partitions[key]
            )
        dfs = [
            self._load(sorted(paths), basePath=parent)
            for parent, paths in paths_by_parent.items()
        ]
        return reduce(DataFrame.union, dfs) if dfs else self.empty()

    def append(self, write_name: str, df: DataFrame) -> list[PartitionValue]:
        """Append `df` and return the partition values written. Idempotent per `write_name`."""
        return self._write(write_name, df.hint("rebalance", self.key), None)

    def replace(
        self,
        write_name: str,
        df: DataFrame,
        retire_keys: Collection[PartitionValue] = (),
        *,
        arranged: bool = False,
    ) -> list[PartitionValue]:
        """Like `append`, but overwrite the partitions present in `df` and also retire those in `retire_keys`.

        Unless `arranged` is set, `df` is rebalanced so that each partition gets a few files of bounded size.
        """
        return self._write(
            write_name, df if arranged else df.hint("rebalance", self.key), retire_keys
        )

    def merge(
        self, write_name: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[PartitionValue]:
        """Like `append`, but use `merge_fn` to merge new rows with each other and with existing rows in their partitions."""
        if self.has(write_name):
            return self._receipt(f"history/{write_name}")["adds"]
        new_df, keys = materialize_with_metric(merge_fn(df), collect_set(self.key))
        existing_keys = self._partitions().keys() & set(keys)
        return (
            self.replace(
                write_name,
                (
                    merge_fn(new_df.unionByName(self.read(existing_keys)))
                    if existing_keys
                    else new_df
                ),
            )
            if keys
            else []
        )

    def retire(self, keys: Iterable[PartitionValue], snapshot_df: DataFrame) -> None:
        """Move partitions from the table to its history, skipping any with files added since `snapshot_df` was read."""
        snapshot_files = {
            unquote(uri).rpartition("/")[2] for uri in snapshot_df.inputFiles()
        }
        partitions = self._inside(self.path)
        paths = (partitions[key] for key in keys if key in partitions)
        unchanged_paths = [
            path for path in paths if snapshot_files.issuperset(self._files.names(path))
        ]
        self._files.move_into(
            f"{self._work}/history/{unique_write_name('retire')}/retired",
            unchanged_paths,
        )

    def _write(
        self,
        write_name: str,
        df: DataFrame,
        retire_keys: Collection[PartitionValue] | None,
    ) -> list[PartitionValue]:
        if self.has(write_name):
            return self._receipt(f"history/{write_name}")["adds"]
        staging_dir = self._stage(df, self.key)
        added_keys = sorted(self._inside(f"{staging_dir}/rows"))
        affected_keys = {*added_keys, *(retire_keys or ())}
        for pending_write in self._pending():
            if any(
                affected_keys.intersection(keys)
                for keys in self._receipt(f"pending/{pending_write}").values()
            ):
                self._complete(pending_write)
        removed_keys = (
            []
            if retire_keys is None
            else sorted(affected_keys & self._inside(self.path).keys())
        )
        self._files.write_text(
            f"{staging_dir}/receipt.json",
            json.dumps({"adds": added_keys, "retires": removed_keys}),
        )
        self._files.rename(staging_dir, f"{self._work}/pending/{write_name}")
        self._complete(write_name)
        return added_keys

    def _complete(self, write_name: str) -> None:
        pending_dir = f"{self._work}/pending/{write_name}"
        live_dirs = self._inside(self.path)
        self._files.move_into(
            f"{pending_dir}/retired",
            [
                live_dirs.pop(key)
                for key in self._outdated(write_name)
                if key in live_dirs
            ],
        )
        new_dirs = self._inside(f"{pending_dir}/rows")
        self._files.move_into(
            self.path, [path for key, path in new_dirs.items() if key not in live_dirs]
        )
        for key in new_dirs.keys() & live_dirs.keys():
            self._files.move_into(
                live_dirs[key],
                [
                    f"{new_dirs[key]}/{file}"
                    for file in self._files.names(new_dirs[key])
                ],
            )
        self._files.rename(pending_dir, f"{self._work}/history/{write_name}")

    def _partitions(self) -> dict[PartitionValue, str]:
        partitions = self._inside(self.path)
        for write_name in self._pending():
            stale_keys = self._outdated(write_name)
            current_partitions = {
                key: path for key, path in partitions.items() if key not in stale_keys
            }
            partitions = (
                self._inside(f"{self._work}/pending/{write_name}/rows")
                | current_partitions
            )
        return partitions

    def _outdated(self, write_name: str) -> set[PartitionValue]:
        """Return the partition values that a pending write has yet to retire."""
        retired_partitions = self._inside(f"{self._work}/pending/{write_name}/retired")
        return (
            set(self._receipt(f"pending/{write_name}")["retires"])
            - retired_partitions.keys()
        )

    def _pending(self) -> list[str]:
        return self._files.names(f"{self._work}/pending")

    def _receipt(self, write_subdir: str) -> dict[str, list[PartitionValue]]:
        return json.loads(
            self._files.read_text(f"{self._work}/{write_subdir}/receipt.json")
        )

    def _inside(self, directory: str) -> dict[PartitionValue, str]:
        parse_value = unquote if self.schema[self.key].dataType == StringType() else int
        prefix = f"{self.key}="
        partition_names = (
            name for name in self._files.names(directory) if name.startswith(prefix)
        )
        return {
            parse_value(name.removeprefix(prefix)): f"{directory}/{name}"
            for name in partition_names
        }
