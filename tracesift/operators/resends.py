"""Deduplicate redelivered and resent records.

`twin` is the deduplication key: records that share it have the same content. Time is bucketed into periods as long as
the deduplication window, so only a key's `first` record in a `period` can be an original. For the remaining records,
only `last_arrival` is needed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, unix_micros

from tracesift.functions.times import to_micros


def reduce_sends(sends: DataFrame) -> DataFrame:
    """Aggregate to one row per `twin` and `period`, which avoids sorting all of a hot key's records in one task."""
    aggregates = F.min("first").alias("first"), F.max("last_arrival").alias(
        "last_arrival"
    )
    return sends.groupBy("twin", "period").agg(*aggregates)


def drop_resends(reduced_sends: DataFrame, dedup_window: timedelta) -> DataFrame:
    """Drop records that arrive within `dedup_window` of the previous one with the same key, even if it was a resend."""
    previous_arrival = lag("last_arrival").over(
        Window.partitionBy("twin").orderBy("period")
    )
    gap_micros = unix_micros("first.arrived_at") - unix_micros(previous_arrival)
    with_gaps = reduced_sends.withColumn("silence", gap_micros)
    return with_gaps.where(
        f"silence IS NULL OR silence > {to_micros(dedup_window)}"
    ).select("period", "first.*")
