"""Shuffle a table into shards of equal row counts with a two-pass external shuffle, using only built-in functions.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket and writes it. Concatenating the buckets gives a uniformly random permutation of the table,
which is split into shards without a global sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    shuffle,
    struct,
    when,
    xxhash64,
)

from tracesift.llm.tasks import columns_except, named
from tracesift.operators.lookups import Lookup
from tracesift.operators.ranking import running_totals

BUCKET_BYTES = 8 << 20
FIELD_OVERHEAD_BYTES = 16


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    keys: Sequence[str],
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle `df` with `assign_shards`, write it to a new directory partitioned by shard, and read it back.

    Reading a shard's files in filename order yields its rows in `slot` order.
    """
    shuffled = assign_shards(df, num_shards, keys, seed=seed, bucket_bytes=bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return (
        df.sparkSession.read.schema(shuffled.schema)
        .parquet(path)
        .select(*map(named, shuffled.columns))
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    keys: Sequence[str],
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` in it. Shard row counts differ by at most one.

    The result is deterministic for the same rows and parameters, regardless of input partitioning or task retries.
    `keys` should uniquely identify a row: rows with equal keys (including nulls) share a bucket, though each still
    gets its own slot. Duplicate, empty, null and long values in other columns need no special handling. Empty input
    gives an empty result. Existing `shard` or `slot` columns are overwritten.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    data_cols = columns_except(df, ["shard", "slot"])
    col_sizes = [
        coalesce(octet_length(col.cast("string")), lit(0)).cast("long")
        for col in data_cols
    ]
    num_rows, total_bytes = df.agg(
        count("*"), F.sum(sum(col_sizes) + FIELD_OVERHEAD_BYTES * len(data_cols))
    ).first()
    num_buckets = (total_bytes or 0) // bucket_bytes + 1

    records = df.select(
        xxhash64(lit(seed), *map(named, keys)).alias("draw"),
        struct(*data_cols).alias("record"),
    )
    bucketed = records.withColumn("bucket", pmod("draw", lit(num_buckets)).cast("int"))
    # Spark's `shuffle` is Fisher-Yates, seeded per partition, so use the bucket id as the partition id.
    sorted_records = array_sort(collect_list(struct("draw", "record")), _compare)
    shuffled = (
        bucketed.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(sorted_records.alias("records"))
        .select("bucket", shuffle("records", seed).alias("records"))
        .select("bucket", posexplode("records").alias("place", "entry"))
    )

    bucket_counts = bucketed.groupBy("bucket").agg(
        count("*").alias("rows"), lit(0).alias("corpus")
    )
    cumulative_counts = running_totals(bucket_counts, ["corpus"], ["bucket"], ["rows"])
    bucket_offsets = cumulative_counts.selectExpr(
        "bucket", "rows_so_far - rows AS start"
    )
    indexed = (
        Lookup(bucket_offsets, ["bucket"])
        .join(shuffled)
        .selectExpr("entry.record", "start + place AS position")
    )
    return indexed.withColumn(
        "shard", expr(f"position * {num_shards} DIV {max(num_rows, 1)}")
    ).selectExpr(
        "record.*",
        "int(shard) AS shard",
        f"position - (shard * {num_rows} + {num_shards - 1}) DIV {num_shards} AS slot",
    )


def _compare(left: Column, right: Column) -> Column:
    """Compare records by hash, then by content, giving a total order that is independent of input order."""
    left_str = left["record"].cast("string")
    right_str = right["record"].cast("string")
    by_hash = when(left["draw"] < right["draw"], -1).when(
        left["draw"] > right["draw"], 1
    )
    return (
        by_hash.when(left_str < right_str, -1)
        .when(left_str > right_str, 1)
        .otherwise(0)
    )
