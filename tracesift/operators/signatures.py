"""Aggregate log records into signature rows and classify them as frequent or rare."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    least,
    lit,
    struct,
    timestamp_millis,
    when,
    xxhash64,
)

from tracesift.defaults import AGGREGATE_BATCH_INTERVAL, MIN_REPEATS
from tracesift.functions.times import (
    extract_date_hour,
    format_timestamp,
    window_end_millis,
)
from tracesift.schema import ROW_KEY, SIGNATURE_FIELDS


def with_batch_id(
    records: DataFrame, batch_interval: timedelta = AGGREGATE_BATCH_INTERVAL
) -> DataFrame:
    """Add `batch_id`: the end time, in epoch milliseconds, of the batch in which the record arrived."""
    return records.withColumn(
        "batch_id", window_end_millis("arrived_at", batch_interval)
    )


def batch_end() -> Column:
    return timestamp_millis("batch_id").alias("batch_end")


def has_trace() -> Column:
    return col("stack_trace_01").isNotNull()


def aggregate_signatures(
    records: DataFrame, id_col: str, counted_col: str = "stack_trace_01"
) -> DataFrame:
    """Aggregate records to one row per `batch_id` and signature, timestamped with the batch end time.

    `number` counts the non-null values of `counted_col`, so by default a signature without a trace always gets 0.
    The row key and sample `message` come from the group's first record, ordered by `id_col` and then `item_no` if
    present. Map-side partial aggregation means that a crash loop shuffles only one row per task.
    """
    item_no = col("item_no") if "item_no" in records.columns else lit(0)
    columns = {
        "row_id": col(id_col),
        "item_no": item_no,
        "number": col(counted_col).isNotNull().cast("bigint"),
    }
    return merge_partial_signatures(records.withColumns(columns))


def merge_partial_signatures(*partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into the rows that `aggregate_signatures` would return for all their records."""
    columns = ["batch_id", *SIGNATURE_FIELDS, *ROW_KEY, "message", "number"]
    combined = reduce(DataFrame.union, (df.select(columns) for df in partials))
    # Spark uses a sort-based aggregate here. Grouping by a hash first avoids most comparisons of long strings.
    return (
        combined.groupBy(
            xxhash64("batch_id", *SIGNATURE_FIELDS), "batch_id", *SIGNATURE_FIELDS
        )
        .agg(
            F.min(struct(*ROW_KEY, "message")).alias("first"),
            F.sum("number").alias("number"),
        )
        .select(
            "first.*",
            "batch_id",
            format_timestamp(batch_end()).alias("date_time"),
            *SIGNATURE_FIELDS,
            "number"
        )
    )


def deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    """Deduplicate stored rows on all non-key columns, keeping the row with the lowest key."""
    non_key_cols = [name for name in signatures.columns if name not in ROW_KEY]
    return (
        signatures.groupBy(*non_key_cols)
        .agg(F.min(struct(*ROW_KEY)).alias("key"))
        .select("key.*", *non_key_cols)
    )


def is_frequent(min_repeats: Column | int = MIN_REPEATS) -> Column:
    """Check whether a signature row reaches `min_repeats` within its own batch. Counts are never summed across rows."""
    return col("number") >= min_repeats


def count_by_frequency(min_repeats: int = MIN_REPEATS) -> tuple[Column, Column]:
    """Return the aggregate expressions for `frequent_rows` and `rare_rows`."""
    frequent = is_frequent(min_repeats)
    return count_if(frequent).alias("frequent_rows"), count_if(~frequent).alias(
        "rare_rows"
    )


def with_alert_budget(counts: DataFrame, max_clusters: int | None = None) -> DataFrame:
    """Add the digest's alert budget for rare rows, derived from `frequent_rows`.

    Rare rows are grouped into `k` clusters, one per two frequent rows, so the digest scales with the error volume.
    If `k` is below 2, `will_cluster` is false and no rare rows are reported. `announced` is the maximum item count.
    """
    frequent = col("frequent_rows")
    k = least(expr("frequent_rows div 2"), lit(max_clusters).cast("bigint"))
    return counts.withColumns(
        {
            "k": k,
            "will_cluster": k > 1,
            "announced": frequent + when(k > 1, k).otherwise(0),
        }
    )


def hourly_alert_budgets(
    signatures: DataFrame, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return the alert budget for each hour, plus an 'all' row for a single digest over the whole input."""
    hourly_counts = signatures.groupBy(extract_date_hour().alias("hour_text")).agg(
        *count_by_frequency(min_repeats)
    )
    total_counts = hourly_counts.selectExpr(
        "'all' AS hour_text",
        "coalesce(sum(frequent_rows), 0) AS frequent_rows",
        "coalesce(sum(rare_rows), 0) AS rare_rows",
    )
    return with_alert_budget(hourly_counts.unionByName(total_counts))
