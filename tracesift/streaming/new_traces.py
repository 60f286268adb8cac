"""Report each previously unseen stack trace once, when it first arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tracesift.functions.keys import FINGERPRINT_TYPE, fingerprint
from tracesift.functions.times import DAY
from tracesift.operators.signatures import has_trace
from tracesift.schema import TRACE_FIELDS, string_columns_ddl
from tracesift.session import materialize_with_metric
from tracesift.sources.tables import AppendOnlyTable
from tracesift.streaming.job import (
    PERIOD_COL,
    RecordStreamJob,
    epoch_write_name,
    period_end_millis,
)

NEW_TRACES_SCHEMA = f"record_id bigint, arrived_at timestamp, host string, message string, {string_columns_ddl(TRACE_FIELDS)}"

_RECORD_COLUMNS = ("arrived_at", "record_id", "host", "message", *TRACE_FIELDS)


class NewTraceDetector(RecordStreamJob):
    """Writes the earliest record, by arrival time, of each trace that isn't in `history` to `reported`.

    Log level and thread are ignored. An earlier record that is delivered late replaces the stored record for its
    trace. `reported` also serves as the job's deduplication state, which therefore never expires.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.reported = self.by_period(
            "reported", f"{NEW_TRACES_SCHEMA}, trace {FINGERPRINT_TYPE}"
        )
        self._known = AppendOnlyTable(
            spark, f"{folder}/known", f"trace {FINGERPRINT_TYPE}"
        )
        self._history = history

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(has_trace()).select(
            fingerprint(TRACE_FIELDS).alias("trace"), *_RECORD_COLUMNS
        )

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        self._known.write(
            "history",
            self._history.select(fingerprint(TRACE_FIELDS).alias("trace")).distinct(),
        )
        # Deduplicate by trace first so that a high-volume trace doesn't skew the joins.
        candidates = _get_first_record_per_trace(batch_df).join(
            self._known.read(), "trace", "left_anti"
        )
        reported_traces = self.reported.read().selectExpr(
            "trace AS seen", "struct(arrived_at, record_id) AS seen_at"
        )
        is_already_reported = expr(
            "trace = seen AND struct(arrived_at, record_id) >= seen_at"
        )
        updates, first_period = materialize_with_metric(
            candidates.join(reported_traces, is_already_reported, "left_anti"),
            F.min(PERIOD_COL),
        )
        if first_period is not None:
            affected_periods = [
                period for period in self.reported.keys() if period >= first_period
            ]
            first_records = _get_first_record_per_trace(
                updates.unionByName(self.reported.read(affected_periods))
            )
            self.reported.replace(
                epoch_write_name(epoch_id), first_records, affected_periods
            )


def _get_first_record_per_trace(records: DataFrame) -> DataFrame:
    first_records = records.groupBy("trace").agg(
        F.min(struct(*_RECORD_COLUMNS)).alias("record")
    )
    return first_records.select(
        "trace", "record.*", period_end_millis("record.arrived_at", DAY)
    )
