"""Ranks, running totals and order statistics that scale to groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows first, so that a large
group spans many partitions (the `slice` column), and then compute offsets from one subtotal per group and partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tracesift.operators.lookups import Lookup
from tracesift.session import TASK_ROWS, materialize, materialize_with_metric

Ordering = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `place`.

    For small `n`, Spark also applies the limit before the shuffle, so a skewed group shuffles only `n` rows per task.
    For larger `n` it would sort each group in a single task, so the rows are numbered with `running_totals` instead.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = running_totals(
            df.withColumn("ranked", lit(1)), keys, order_by, ["ranked"]
        )
        return numbered.where(f"ranked_so_far <= {n}").selectExpr(
            *df.columns, "int(ranked_so_far) AS place"
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def assign_range_slices(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Range-partition by `order_by` and add the partition id as `slice`. Sizes stay about even despite group skew."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, value_cols: Sequence[str]
) -> DataFrame:
    """Add `<name>_so_far` (inclusive running total) and `<name>_in_group` (group total) for each of `value_cols`.

    `order_by` must not have ties within a group.
    """
    df, row_count = materialize_with_metric(df, count("*"))
    if row_count <= TASK_ROWS.of(df.sparkSession):
        return _window_totals(df, keys, order_by, value_cols)

    sliced = assign_range_slices(df, [*keys, *order_by])
    slice_totals = sliced.groupBy(*keys, "slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = _window_totals(slice_totals, keys, ["slice"], value_cols).selectExpr(
        *keys,
        "slice",
        *(f"{name}_so_far - {name} AS {name}_before" for name in value_cols),
        *(f"{name}_in_group AS {name}_overall" for name in value_cols),
    )
    local_totals = _window_totals(sliced, [*keys, "slice"], order_by, value_cols)
    return (
        Lookup(offsets, [*keys, "slice"])
        .join(local_totals)
        .selectExpr(
            *df.columns,
            *(f"{name}_before + {name}_so_far AS {name}_so_far" for name in value_cols),
            *(f"{name}_overall AS {name}_in_group" for name in value_cols),
        )
    )


def _window_totals(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, value_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"{name}_so_far")
            for name in value_cols
        ),
        *(
            F.sum(name).over(full_window).alias(f"{name}_in_group")
            for name in value_cols
        ),
    )


def order_statistic(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the exact `value_col` at 1-based ascending rank `rank_fn(n)` among each group's n non-null values."""
    value_counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("tally"))
    )
    target_rank = rank_fn(col("tally_in_group"))
    cumulative_count = col("tally_so_far")
    return (
        running_totals(value_counts, keys, [value_col], ["tally"])
        .where(
            (cumulative_count - col("tally") < target_rank)
            & (target_rank <= cumulative_count)
        )
        .select(*keys, value_col)
    )
