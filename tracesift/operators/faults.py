"""Detect faults that the per-batch frequency threshold misses, and summarize those it catches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    struct,
)

from tracesift.defaults import AGGREGATE_BATCH_INTERVAL, MIN_REPEATS
from tracesift.functions.keys import fingerprint
from tracesift.functions.text import error_code, mask_digits
from tracesift.functions.times import HOUR, to_millis, window_start
from tracesift.operators.ranking import top_n_per_group
from tracesift.operators.signatures import (
    batch_end,
    has_trace,
    is_frequent,
    with_batch_id,
)
from tracesift.schema import SIGNATURE_FIELDS, SIGNATURE_PREFIX_FIELDS, TRACE_FIELDS


def _sample_row(id_col: str, id_alias: str) -> Column:
    """Return an aggregate of the group's minimum id, named `id_alias`, and that row's report columns."""
    return F.min(
        struct(col(id_col).alias(id_alias), *SIGNATURE_PREFIX_FIELDS, "message")
    ).alias("sample")


def _most_common_value(condition: str) -> Column:
    """Return an aggregate of the non-null `value` with the most `records`, breaking ties by smallest value."""
    return expr(
        f"min_by(value, struct(-records, value)) FILTER (WHERE {condition} AND value IS NOT NULL)"
    )


def find_slow_burn_signatures(
    signatures: DataFrame, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Find signatures that reach the frequency threshold across several batches, but not in any single row."""
    return (
        signatures.groupBy(fingerprint(SIGNATURE_FIELDS))
        .agg(
            _sample_row("row_id", "first_row_id"),
            count_distinct("batch_id").alias("batches"),
            F.sum("number").alias("total_number"),
            F.min("date_time").alias("first_seen"),
            F.max("date_time").alias("last_seen"),
            bool_or(is_frequent(min_repeats)).alias("ever_frequent"),
        )
        .where(f"NOT ever_frequent AND batches > 1 AND total_number >= {min_repeats}")
        .select("sample.*", "batches", "total_number", "first_seen", "last_seen")
    )


def find_cross_thread_faults(
    records: DataFrame, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Find faults that are frequent in a batch across all threads, but not on any single thread."""
    fault_keys = ["batch_id", "trace", "log_level", "stack_trace_01"]
    return (
        with_batch_id(records.where(has_trace()))
        .withColumn("trace", fingerprint(TRACE_FIELDS))
        .groupBy(*fault_keys, "multi_thread_id")
        .agg(F.min("record_id").alias("record_id"), count("*").alias("on_thread"))
        .groupBy(*fault_keys)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.sum("on_thread").alias("records"),
            count("*").alias("threads"),
            F.max("on_thread").alias("busiest"),
        )
        .where(f"records >= {min_repeats} AND busiest < {min_repeats}")
        .select(
            "first_record_id",
            batch_end(),
            "log_level",
            "stack_trace_01",
            "records",
            "threads",
        )
    )


def find_floods_without_trace(
    records: DataFrame, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Find messages without a trace that repeat in a batch, ignoring digits. Their signature count is always 0."""
    return (
        with_batch_id(records.where(~has_trace()))
        .groupBy(
            "batch_id", "log_level", mask_digits("message").alias("message_pattern")
        )
        .agg(
            F.min("record_id").alias("first_record_id"),
            count("*").alias("records"),
            count_distinct("host").alias("hosts"),
        )
        .where(col("records") >= min_repeats)
        .select(
            "first_record_id",
            batch_end(),
            "log_level",
            "message_pattern",
            "records",
            "hosts",
        )
    )


def summarize_frequent_signatures(
    records: DataFrame, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Summarize the hosts, message variants and sender timestamp range of each frequent signature per batch."""
    # Unpivot so that each record is counted once by host and once by message in a single scan.
    facets = expr("stack(2, false, host, true, message) AS (is_message, value)")
    counts = (
        with_batch_id(records.where(has_trace()))
        .withColumn("key", fingerprint(SIGNATURE_FIELDS))
        .select("batch_id", "key", "record_id", "logged_at", facets)
        .groupBy("batch_id", "key", "is_message", "value")
        .agg(
            count("*").alias("records"),
            F.min("record_id").alias("first_record_id"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    message_filter = "FILTER (WHERE is_message AND value IS NOT NULL)"
    return (
        counts.groupBy("batch_id", "key")
        .agg(
            F.min("first_record_id").alias("first_record_id"),
            batch_end(),
            expr("sum(records) FILTER (WHERE is_message) AS number"),
            expr("count(value) FILTER (WHERE NOT is_message) AS hosts"),
            expr(f"count(*) {message_filter} AS message_variants"),
            _most_common_value("is_message").alias("top_message"),
            expr(f"coalesce(max(records) {message_filter}, 0) AS top_message_records"),
            F.min("first_logged_at").alias("first_logged_at"),
            F.max("last_logged_at").alias("last_logged_at"),
        )
        .where(is_frequent(min_repeats))
        .drop("batch_id", "key")
    )


def top_signatures_by_hour(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's `top_n` most frequent signatures and their hourly share, among records with a trace."""
    traced = records.where(has_trace()).withColumn(
        "hour_start", window_start("arrived_at", HOUR)
    )
    counts = traced.groupBy(fingerprint(SIGNATURE_FIELDS), "hour_start").agg(
        _sample_row("record_id", "first_record_id"), count("*").alias("records")
    )
    return (
        top_n_per_group(
            counts, ["hour_start"], [desc("records"), "sample.first_record_id"], top_n
        )
        .join(
            traced.groupBy("hour_start").agg(count("*").alias("hour_records")),
            "hour_start",
        )
        .selectExpr(
            "hour_start",
            "place",
            "sample.*",
            "records",
            "records / hour_records AS hour_share",
        )
    )


def summarize_by_error_code(records: DataFrame) -> DataFrame:
    """Return record and host counts, time range and most common exception line per error code in the messages."""
    return (
        records.withColumn("error_code", error_code("message"))
        .where("error_code IS NOT NULL")
        .select(
            "error_code",
            "arrived_at",
            expr("stack(2, true, host, false, stack_trace_01) AS (is_host, value)"),
        )
        .groupBy("error_code", "is_host", "value")
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
        .groupBy("error_code")
        .agg(
            expr("sum(records) FILTER (WHERE is_host) AS records"),
            expr("count(value) FILTER (WHERE is_host) AS hosts"),
            F.min("first").alias("first_arrived_at"),
            F.max("last").alias("last_arrived_at"),
            _most_common_value("NOT is_host").alias("top_exception"),
        )
    )


def detect_spikes(
    records: DataFrame,
    baseline: timedelta = HOUR,
    factor: int = 5,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Find exceptions that are frequent in a batch and reach `factor` times their mean over the preceding `baseline`.

    Batches without a full baseline period of history are skipped.
    """
    baseline_batches = baseline // AGGREGATE_BATCH_INTERVAL
    traced = with_batch_id(records.where(has_trace()))
    # Aggregation leaves one row per exception and batch regardless of volume, so window partitions stay small.
    baseline_window = (
        Window.partitionBy("stack_trace_01")
        .orderBy("batch_id")
        .rangeBetween(-to_millis(baseline), -1)
    )
    return (
        traced.groupBy("batch_id", "stack_trace_01")
        .agg(count("*").alias("records"), count_distinct("host").alias("hosts"))
        .withColumn(
            "prior_records", coalesce(F.sum("records").over(baseline_window), lit(0))
        )
        .where(
            f"records >= {min_repeats} AND {baseline_batches} * records >= {factor} * prior_records"
        )
        .where(
            col("batch_id")
            >= traced.agg(F.min("batch_id")).scalar() + to_millis(baseline)
        )
        .select(batch_end(), "stack_trace_01", "records", "prior_records", "hosts")
    )
