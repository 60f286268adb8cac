"""Rate-limit alerts to at most one per signature per cooldown period."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_micros

from tracesift.defaults import MIN_REPEATS
from tracesift.functions.keys import FINGERPRINT_TYPE, fingerprint
from tracesift.functions.text import build_alert_text
from tracesift.functions.times import to_micros, parse_timestamp
from tracesift.operators.signatures import is_frequent
from tracesift.schema import SIGNATURE_FIELDS

# Aggregates one or more rows of a signature: the `first` row, its timestamp `at`, the row count and summed `number`.
ALERT_COUNTS_SCHEMA = (
    f"signature {FINGERPRINT_TYPE}, at bigint, "
    "first struct<row_id: bigint, date_time: string, number: bigint, alert_text: string>, "
    "row_count bigint, total_number bigint"
)


def alert_candidates(
    signatures: DataFrame, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Convert each frequent row with a valid timestamp to `ALERT_COUNTS_SCHEMA`, with a `row_count` of 1."""
    alert_counts = signatures.where(is_frequent(min_repeats)).select(
        fingerprint(SIGNATURE_FIELDS).alias("signature"),
        unix_micros(parse_timestamp(col("date_time"))).alias("at"),
        struct(
            "row_id",
            "date_time",
            "number",
            build_alert_text(skip_nulls=True).alias("alert_text"),
        ).alias("first"),
        lit(1).cast("bigint").alias("row_count"),
        col("number").alias("total_number"),
    )
    return alert_counts.where("at IS NOT NULL")


def merge_counts_by_timestamp(alert_counts: DataFrame) -> DataFrame:
    """Aggregate by signature and timestamp, so rows per signature are bounded by the time range, not input volume."""
    return alert_counts.groupBy("signature", "at").agg(
        F.min("first").alias("first"), *_totals()
    )


def apply_cooldown(alert_counts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Merge each row into its signature's last sent alert, unless `cooldown` has elapsed since that alert."""
    cooldown_micros = to_micros(cooldown)

    def add_sent_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_sent = np.zeros((0, 3), np.int64)
        for batch in batches:
            events = np.vstack(
                [
                    last_sent,
                    np.column_stack([*batch["signature"].flatten(), batch["at"]]),
                ]
            )
            is_first = np.append(True, (events[1:, :2] != events[:-1, :2]).any(axis=1))
            sent = events[
                _find_last_sent_indices(events[:, 2], is_first, cooldown_micros)
            ][len(last_sent) :]
            yield batch.append_column("sent_at", pa.array(sent[:, 2]))
            last_sent = sent[-1:]

    return (
        alert_counts.repartition("signature")
        .sortWithinPartitions("signature", "at")
        .mapInArrow(add_sent_at, f"{ALERT_COUNTS_SCHEMA}, sent_at bigint")
        .groupBy("signature", "sent_at")
        .agg(expr("min(first) FILTER (WHERE at = sent_at) AS first"), *_totals())
        .withColumnRenamed("sent_at", "at")
    )


def _totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("row_count", "total_number")]


def _find_last_sent_indices(
    timestamps: np.ndarray, is_first: np.ndarray, cooldown: int
) -> np.ndarray:
    """Return, for each event, the index of the latest sent event at or before it.

    A signature's first event is always sent, as is any event after a gap of at least `cooldown`. Starting from all of
    these, a vectorized search repeatedly advances to the first event at or after the end of each cooldown.
    """
    gaps = np.where(
        is_first, cooldown, np.minimum(np.diff(timestamps, prepend=0), cooldown)
    )
    elapsed = np.cumsum(gaps)
    is_sent = np.append(gaps == cooldown, True)
    frontier = np.flatnonzero(is_sent[:-1])
    while len(frontier):
        frontier = np.searchsorted(elapsed, elapsed[frontier] + cooldown)
        frontier = frontier[~is_sent[frontier]]
        is_sent[frontier] = True
    return np.flatnonzero(is_sent)[np.cumsum(is_sent[:-1]) - 1]
