"""Arrival-time analysis: latest records, ingestion gaps, and the lag between event time and arrival time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from tracesift.defaults import AGGREGATE_BATCH_INTERVAL, PREVIEW_ROWS
from tracesift.functions.keys import hash_bucket
from tracesift.functions.times import to_millis, window_end_millis
from tracesift.operators.lookups import null_safe_join
from tracesift.operators.ranking import order_statistic, running_totals
from tracesift.session import materialize


def get_latest_records(records: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the latest `limit` records by arrival time, with their 1-based rank in `place`.

    A plain sort and limit would send `limit` full records from every task to a single task. To avoid this, a first pass
    over only the timestamp and id computes a cutoff: the `limit`-th largest of the maximum keys of each hash bucket.
    """
    sort_key = struct("arrived_at", "record_id")
    latest_per_bucket = records.groupBy(hash_bucket(2 * limit, "record_id")).agg(
        F.max(sort_key).alias("key")
    )
    num_keys, cutoff_micros, cutoff_id = (
        latest_per_bucket.orderBy(desc("key"))
        .limit(limit)
        .selectExpr(
            "count(*)", "unix_micros(min(key).arrived_at)", "min(key).record_id"
        )
        .first()
    )
    if num_keys == limit:
        arrived_at = col("arrived_at")
        cutoff = timestamp_micros(lit(cutoff_micros))
        records = records.where(
            (arrived_at > cutoff)
            | ((arrived_at == cutoff) & (col("record_id") >= cutoff_id))
        )
    sort_order = [desc("arrived_at"), desc("record_id")]
    rank = row_number().over(Window.orderBy(*sort_order))
    return records.orderBy(*sort_order).limit(limit).select(rank.alias("place"), "*")


def lag_by_host(
    records: DataFrame, batch_interval: timedelta = AGGREGATE_BATCH_INTERVAL
) -> DataFrame:
    """Return late and early record counts and the exact median and maximum arrival lag for each host.

    A record is late or early if it arrived in a different batch window than the one it was logged in.
    """
    lags = records.select(
        "host",
        (unix_micros("arrived_at") - unix_micros("logged_at")).alias("lag_us"),
        (
            window_end_millis("arrived_at", batch_interval)
            - window_end_millis("logged_at", batch_interval)
        ).alias("batch_lag"),
    )
    host_stats = lags.groupBy("host").agg(
        count("*").alias("records"),
        expr("count_if(lag_us IS NULL) AS no_clock"),
        expr("count_if(batch_lag > 0) AS late_records"),
        expr("count_if(batch_lag < 0) AS early_records"),
        F.max("lag_us").alias("max_lag_us"),
    )
    medians = order_statistic(
        lags, ["host"], "lag_us", lambda lag_count: ceil(lag_count / 2)
    )
    return null_safe_join(host_stats, medians, ["host"], "left").selectExpr(
        "host",
        "records",
        "no_clock",
        "late_records",
        "early_records",
        "lag_us AS median_lag_us",
        "max_lag_us",
    )


def find_arrival_gaps(
    records: DataFrame, batch_interval: timedelta = AGGREGATE_BATCH_INTERVAL
) -> DataFrame:
    """Return one row per gap of consecutive empty batches, with the record counts of the batches before and after it.

    Any backlog lands in the batch after the gap. `backlog_records` counts its records that were logged during the gap.
    """
    arrival_window, event_window = (
        window_end_millis(time_col, batch_interval)
        for time_col in ("arrived_at", "logged_at")
    )
    counts = materialize(
        records.groupBy(
            arrival_window.alias("batch_id"), event_window.alias("logged_in")
        ).count()
    )
    batches = counts.groupBy("batch_id").agg(
        F.sum("count").alias("records"), lit(1).alias("batches")
    )
    numbered_batches = running_totals(batches, [], ["batch_id"], ["batches"])
    previous_batches = numbered_batches.selectExpr(
        "batches_so_far + 1 AS batches_so_far",
        "batch_id AS since",
        "records AS records_before",
    )
    gap_end = col("batch_id") - to_millis(batch_interval)
    is_logged_in_gap = (col("logged_in") > col("since")) & (col("logged_in") <= gap_end)
    return (
        numbered_batches.join(previous_batches, "batches_so_far")
        .where(col("since") < gap_end)
        .join(counts, "batch_id")
        .groupBy(
            timestamp_millis("since").alias("silent_from"),
            timestamp_millis(gap_end).alias("silent_until"),
            "records_before",
            col("records").alias("records_after"),
        )
        .agg(
            F.sum(when(is_logged_in_gap, col("count")).otherwise(0)).alias(
                "backlog_records"
            )
        )
    )
