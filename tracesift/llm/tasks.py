"""Shared helpers for running Arrow tasks and joining their results back to the input."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, broadcast, col, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tracesift.llm.kernels.arrays import slice_by_bytes
from tracesift.operators.lookups import Lookup
from tracesift.session import (
    BROADCAST_LOOKUP_BYTES,
    materialize,
    overridden,
    set_default_conf,
)

BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


class WorkerCache:
    """Lazily builds an object from the broadcast `parts` once per Python worker and reuses it across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Any], *parts: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"parts": parts})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["parts"])
        return cache["built"]


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting it to escape special characters."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [named(name) for name in df.columns if name.lower() not in excluded]


def concat_and_release(parts: Sequence[pa.Array]) -> pa.Array:
    """Concatenate a batch's partial results, releasing unused Arrow memory so that idle workers don't retain it."""
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(parts)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a capped batch size, releasing unused Arrow memory at the end of each task."""
    limit_arrow_batch_size(df.sparkSession)

    def apply_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release, schema_ddl)


def with_fields(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[..., Sequence],
    text_col: Column | str,
    *other_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of `text_col` and `other_cols`, adding its results as the columns in `schema_ddl`.

    Existing columns with the same names are replaced. Only the input columns leave the JVM, and the UDF is evaluated
    only once per row.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice in slice_by_bytes(columns[0], slice_bytes):
            values = func(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(value, field.type)
                for value, field in zip(values, arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return concat_and_release(results)

    result_col = arrow_udf(compute_batch, schema).asNondeterministic()(
        text_col, *other_cols
    )
    return df.select(*columns_except(df, schema.names), inline(array(result_col)))


def measured(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it is small enough, to avoid shuffling texts when joining to it."""
    lookup = Lookup(df, [])
    return (
        broadcast(lookup.facts)
        if lookup.size_bytes <= BROADCAST_LOOKUP_BYTES.of(df.sparkSession)
        else lookup.facts
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes each action's shuffle files as soon as the action completes."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_and_release(df: DataFrame) -> DataFrame:
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df.select("*"))
