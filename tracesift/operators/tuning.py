"""What-if reports for tuning the batch interval, signature stack depth and frequency threshold."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from tracesift.defaults import MIN_REPEATS
from tracesift.functions.keys import fingerprint
from tracesift.functions.times import HOUR, window_end_millis, window_start
from tracesift.operators.signatures import (
    has_trace,
    is_frequent,
    with_alert_budget,
    with_batch_id,
)
from tracesift.schema import SIGNATURE_FIELDS, TRACE_FIELDS


def _group_summary() -> list[Column]:
    """Return aggregate expressions that count signatures, frequent signatures and the records the latter cover."""
    frequent = col("traced") & (col("records") >= MIN_REPEATS)
    return [
        count("records").alias("signatures"),
        count_if(frequent).alias("frequent_signatures"),
        F.sum(when(frequent, col("records")).otherwise(0)).alias("covered_records"),
    ]


def _count_records(records: DataFrame, *keys: Column | str) -> DataFrame:
    return records.groupBy(*keys, has_trace().alias("traced")).agg(
        count("*").alias("records")
    )


def _fill_missing_rows(
    report: DataFrame, key_col: str, values: Sequence[int]
) -> DataFrame:
    """Add a zero-filled row for each of `values` missing from `report`, e.g. when the input is empty."""
    expected_keys = report.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(key_col)
    )
    return expected_keys.join(report, key_col, "left").fillna(0)


def reduction_by_hour(records: DataFrame) -> DataFrame:
    """Report how much signature aggregation reduces log volume, per hour and overall (null `hour_start`)."""
    hour = window_start("arrived_at", HOUR).alias("hour_start")
    hourly = (
        _count_records(
            with_batch_id(records), hour, "batch_id", fingerprint(SIGNATURE_FIELDS)
        )
        .groupBy("hour_start")
        .agg(F.sum("records").alias("records"), *_group_summary())
    )
    overall = hourly.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in hourly.columns[1:])
    )
    report = hourly.unionByName(overall, allowMissingColumns=True)
    return report.withColumn("reduction", try_divide("records", "signatures"))


def sweep_batch_lengths(records: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Count signature rows and alerts for each batch interval (in seconds), in a single scan of `records`."""
    start = window_start("arrived_at", timedelta(seconds=gcd(*intervals))).alias(
        "start"
    )
    counts = _count_records(records, start, fingerprint(SIGNATURE_FIELDS).alias("key"))
    batches = [
        struct(lit(secs), window_end_millis("start", timedelta(seconds=secs)))
        for secs in intervals
    ]
    totals = [
        F.sum(name).alias(name)
        for name in ("signatures", "frequent_signatures", "covered_records")
    ]
    report = (
        counts.select(
            "key",
            "traced",
            "records",
            inline(array(*batches)).alias("batch_seconds", "batch_id"),
        )
        .groupBy("batch_seconds", "batch_id", "key", "traced")
        .agg(F.sum("records").alias("records"))
        .groupBy("batch_seconds", "batch_id")
        .agg(F.sum("records").alias("batch_records"), *_group_summary())
        .groupBy("batch_seconds")
        .agg(
            count("*").alias("batches"),
            *totals,
            F.max("batch_records").alias("largest_batch"),
        )
    )
    return _fill_missing_rows(report, "batch_seconds", intervals)


def sweep_stack_depths(records: DataFrame) -> DataFrame:
    """Count signature rows for each stack depth (number of leading stack fields in the key), in a single scan."""
    depths = range(1, len(TRACE_FIELDS) + 1)
    # Derive each depth's key from the previous key and the next field, so every field is hashed only once.
    keyed = with_batch_id(records).withColumn(
        "key_0", fingerprint(["batch_id", "log_level", "multi_thread_id"])
    )
    for depth, field in zip(depths, TRACE_FIELDS):
        keyed = keyed.withColumn(
            f"key_{depth}", fingerprint([f"key_{depth - 1}", field])
        )
    keys = posexplode(array(*(f"key_{depth}" for depth in depths))).alias(
        "position", "key"
    )
    report = (
        _count_records(
            keyed.select("stack_trace_01", keys), "position", "key.high", "key.low"
        )
        .groupBy(expr("position + 1 AS stack_depth"))
        .agg(*_group_summary(), count_if(col("records") == 1).alias("singletons"))
    )
    return _fill_missing_rows(report, "stack_depth", depths)


def sweep_thresholds(signatures: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Report the digest size for each frequency threshold."""
    counts = (
        signatures.where(is_frequent(min(thresholds)))
        .groupBy(fingerprint(SIGNATURE_FIELDS).alias("key"), "number")
        .agg(count("*").alias("row_count"))
    )
    report = (
        counts.withColumn("min_repeats", explode(lit(list(thresholds))))
        .where(is_frequent(col("min_repeats")))
        .groupBy("min_repeats")
        .agg(
            F.sum("row_count").alias("frequent_rows"),
            expr("sum(row_count * number) AS covered_number"),
            count_distinct("key").alias("distinct_signatures"),
        )
    )
    rare_rows = (signatures.agg(count("*")).scalar() - col("frequent_rows")).alias(
        "rare_rows"
    )
    return with_alert_budget(
        _fill_missing_rows(report, "min_repeats", thresholds)
    ).select(
        "min_repeats",
        "frequent_rows",
        rare_rows,
        "covered_number",
        "distinct_signatures",
        "k",
        "announced",
    )
