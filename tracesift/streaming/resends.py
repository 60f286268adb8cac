"""Deduplicate redelivered or resent records before counting signatures, so that retries don't trigger alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from tracesift.defaults import AGGREGATE_BATCH_INTERVAL
from tracesift.functions.keys import FINGERPRINT_TYPE, fingerprint
from tracesift.functions.times import HOUR, to_millis
from tracesift.operators.resends import drop_resends, reduce_sends
from tracesift.operators.signatures import batch_end, has_trace, with_batch_id
from tracesift.schema import SIGNATURE_FIELDS
from tracesift.streaming.job import (
    PERIOD_COL,
    RecordStreamJob,
    epoch_write_name,
    period_end_millis,
)

_FIRST_RECORD_TYPE = f"struct<arrived_at: timestamp, record_id: bigint, signature: {FINGERPRINT_TYPE}, traced: boolean>"


class ResendDeduplicator(RecordStreamJob):
    """Maintains one row in `signatures` for each batch and signature that has records left after deduplication.

    A record is a resend if one with the same content arrived at most `dedup_window` before it. Deduplication state is
    partitioned into periods of that length, so a late record is evaluated at its own arrival time and may reclassify
    a later record as a resend.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dedup_window: timedelta = HOUR,
        batch: timedelta = AGGREGATE_BATCH_INTERVAL,
    ):
        if dedup_window % batch:
            raise ValueError(
                "The time within which a record is a resend must be a whole number of batches."
            )
        super().__init__(spark, folder)
        schema = "first_record_id bigint, batch_end timestamp, kept_records bigint, number bigint"
        self.signatures = self.by_period("signatures", schema)
        self._twins = self.by_period(
            "twins",
            f"twin {FINGERPRINT_TYPE}, first {_FIRST_RECORD_TYPE}, last_arrival timestamp",
        )
        self.trigger, self._within = batch, dedup_window

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("signature", fingerprint(SIGNATURE_FIELDS)).select(
            fingerprint(["signature", "logged_at", "host", "message"]).alias("twin"),
            period_end_millis("arrived_at", self._within),
            struct(
                "arrived_at", "record_id", "signature", has_trace().alias("traced")
            ).alias("first"),
            col("arrived_at").alias("last_arrival"),
        )

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        write_name = epoch_write_name(epoch_id)
        period_millis = to_millis(self._within)
        periods = self._twins.merge(write_name, batch_df, reduce_sends)
        if not periods:
            return
        affected_periods = {
            period + offset for period in periods for offset in (0, period_millis)
        }
        dedup_state = self._twins.read(
            affected_periods.union(period - period_millis for period in periods)
        )
        deduplicated = drop_resends(dedup_state, self._within).where(
            col(PERIOD_COL).isin(affected_periods)
        )
        counts = (
            with_batch_id(deduplicated, self.trigger)
            .groupBy(PERIOD_COL, batch_end(), "signature")
            .agg(
                F.min("record_id").alias("first_record_id"),
                count("*").alias("kept_records"),
                count_if("traced").alias("number"),
            )
        )
        self.signatures.replace(write_name, counts, affected_periods)
