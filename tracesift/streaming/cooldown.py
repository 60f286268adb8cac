"""Alert on a frequent signature once per cooldown period instead of in every batch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, timestamp_micros

from tracesift.defaults import MIN_REPEATS
from tracesift.functions.times import to_millis
from tracesift.operators.cooldown import (
    ALERT_COUNTS_SCHEMA,
    alert_candidates,
    apply_cooldown,
    merge_counts_by_timestamp,
)
from tracesift.streaming.job import (
    PERIOD_COL,
    SignatureStreamJob,
    epoch_write_name,
    period_end_millis,
)


class AlertCooldown(SignatureStreamJob):
    """Appends each alert to `outbox` as soon as it fires, and counts the rows suppressed during its cooldown.

    A late-arriving row causes alerts to be recomputed from its event time onward, so `alerts` always reflects all rows
    received. The outbox is deduplicated, but cannot retract an alert that a late row would have suppressed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cooldown: timedelta = timedelta(minutes=30),
        min_repeats: int = MIN_REPEATS,
    ):
        super().__init__(spark, folder)
        self.outbox = self.by_period(
            "outbox",
            "row_id bigint, date_time string, number bigint, alert_text string",
        )
        self._seen = self.by_period("seen", ALERT_COUNTS_SCHEMA)
        self._sent = self.by_period("sent", ALERT_COUNTS_SCHEMA)
        self._wait = cooldown
        self._min_repeats = min_repeats
        self._period = period_end_millis(timestamp_micros("at"), cooldown)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return alert_candidates(stream_df, self._min_repeats)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        write_name = epoch_write_name(epoch_id)
        periods = self._seen.append(
            write_name, merge_counts_by_timestamp(batch_df).select("*", self._period)
        )
        if not periods:
            return
        # The period length equals the cooldown, so only cooldowns started in the previous period can carry over.
        previous_period = periods[0] - to_millis(self._wait)
        affected_periods = [
            period for period in self._seen.keys() if period > previous_period
        ]
        cooldowns_df = self._sent.read([previous_period]).selectExpr(
            "signature AS waiting", "at AS since"
        )
        carryover_df = self._seen.read([previous_period]).join(
            cooldowns_df, expr("signature = waiting AND at >= since"), "left_semi"
        )
        sent_df = apply_cooldown(
            carryover_df.union(self._seen.read(affected_periods)).drop(PERIOD_COL),
            self._wait,
        )
        updated_periods = self._sent.replace(
            write_name, sent_df.select("*", self._period), affected_periods
        )
        alerts_df = self._sent.read(updated_periods).select("first.*", PERIOD_COL)
        self.outbox.append(
            write_name,
            alerts_df.join(self.outbox.read(updated_periods), "row_id", "left_anti"),
        )

    def alerts(self) -> DataFrame:
        """Return each sent alert with the count and total `number` of the rows it has suppressed so far."""
        suppressed_exprs = (
            "row_count - 1 AS held_rows",
            "total_number - first.number AS held_number",
        )
        return self._sent.read().selectExpr(
            "first.row_id", "first.date_time", "first.number", *suppressed_exprs
        )
