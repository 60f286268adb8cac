"""Spark session setup, checkpointing, and the size thresholds used to select execution plans."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many short queries. These three settings reduce per-query codegen and call-site capture overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class SizeThreshold:
    """A configurable size limit up to which a cheaper plan is safe. It does not affect results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


BROADCAST_LOOKUP_BYTES = SizeThreshold("spark.tracesift.broadcastLookupBytes", 32 << 20)
BROADCAST_CENTROID_WEIGHTS = SizeThreshold(
    "spark.tracesift.broadcastCentreWeights", 5_000_000
)
TASK_ROWS = SizeThreshold("spark.tracesift.taskRows", 50_000)
SPLIT_BYTES = SizeThreshold("spark.tracesift.splitBytes", 8 << 20)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tracesift").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tracesift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tracesift/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. The checkpoint is on shared storage and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return _reset_inflated_size_estimate(df.checkpoint())


def _reset_inflated_size_estimate(df: DataFrame) -> DataFrame:
    """Discard the size statistics of a checkpointed DataFrame if the estimate exceeds `sys.maxsize`.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its inputs. In a loop, the
    number of digits therefore grows exponentially, until computing the estimate dominates driver CPU and memory.
    """
    spark = df.sparkSession
    execution = df._jdf.queryExecution()
    if execution.analyzed().stats().sizeInBytes() <= sys.maxsize:
        return df
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        execution.toRdd(), df._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `df` and compute the aggregate `metric` in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse across actions in the block, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def set_default_conf(spark: SparkSession, key: str, value: object) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_splits(
    spark: SparkSession, input_bytes: int = 0
) -> AbstractContextManager:
    """Temporarily cap the input split size and use at least one shuffle partition per split of `input_bytes`.

    Logs compress 10x or more, so a default-sized split can expand to gigabytes. Finer-grained settings are preserved.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    split_bytes = SPLIT_BYTES.of(spark)
    shuffle_partitions_key = "spark.sql.shuffle.partitions"
    limits = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // 16,
    }
    settings = {
        key: min(parse_bytes(spark.conf.get(key)), limit)
        for key, limit in limits.items()
    }
    if input_bytes // split_bytes > int(spark.conf.get(shuffle_partitions_key)):
        settings[shuffle_partitions_key] = input_bytes // split_bytes
    return overridden(spark, {key: str(value) for key, value in settings.items()})


@contextmanager
def alongside(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Run independent Spark actions in background threads. Wait for all of them on exit, even if the block raises."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield futures
    for action in futures:
        action.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with alongside(spark, *actions) as futures:
        return [future.result() for future in futures]
