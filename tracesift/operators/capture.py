"""Capture the console lines around an error marker."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, when

from tracesift.defaults import ERROR_MARKER
from tracesift.functions.text import error_code
from tracesift.functions.times import to_millis
from tracesift.operators.lookups import Lookup


@dataclass(frozen=True)
class CaptureRule:
    """Criteria for selecting which batches to capture.

    match: 'line' requires the whole line to equal the marker; 'substring' matches the marker anywhere in the line.
    carry_over: also capture the batch right after a matching one, so traces spanning the boundary are not truncated.
    """

    marker: str = ERROR_MARKER
    match: Literal["line", "substring"] = "line"
    carry_over: bool = False

    def is_match(self) -> Column:
        line = col("line_text")
        return {"line": line == self.marker, "substring": line.contains(self.marker)}[
            self.match
        ].eqNullSafe(True)


def capture_new_lines(
    lines: DataFrame, rule: CaptureRule, batch_interval: timedelta, epoch: int
) -> DataFrame | None:
    """Return the lines newly captured by `rule` in `epoch`, or None if there are none.

    Each input line must have a `batch_id` and its arrival `epoch`. The result adds `is_match` and `error_code`.
    """
    batches = lines.groupBy("batch_id").agg(
        F.min(when(rule.is_match(), col("epoch"))).alias("kept_since"),
        F.max("epoch").alias("grown_in"),
    )
    if rule.carry_over:
        next_batches = batches.selectExpr(
            f"batch_id + {to_millis(batch_interval)} AS batch_id",
            "kept_since AS carried_since",
        )
        with_carry_over = batches.join(next_batches, "batch_id", "left")
        batches = with_carry_over.withColumn(
            "kept_since", least("kept_since", "carried_since")
        )
    changed_batches = batches.where(
        f"kept_since IS NOT NULL AND greatest(kept_since, grown_in) = {epoch}"
    )
    batch_lookup = Lookup(
        changed_batches.select("batch_id", "kept_since"), ["batch_id"]
    )
    if batch_lookup.is_empty:
        return None
    label_cols = {
        "is_match": rule.is_match(),
        "error_code": error_code("line_text", rule.marker),
    }
    return (
        batch_lookup.join(lines)
        .where(greatest("kept_since", "epoch") == epoch)
        .withColumns(label_cols)
    )


def with_carried_over(captured: DataFrame) -> DataFrame:
    """Add a `carried_over` flag, true when no captured line with the same `batch_end` matches the marker."""
    batches = captured.groupBy("batch_end").agg(
        (~bool_or("is_match")).alias("carried_over")
    )
    return Lookup(batches, ["batch_end"]).join(captured)
