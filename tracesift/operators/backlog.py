"""Split signature rows into processed and pending for each detector, based on ledger entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit

from tracesift.operators.lookups import Lookup
from tracesift.operators.signatures import count_by_frequency

DIGEST, OUTLIERS = "digest", "outliers"
DETECTORS = (DIGEST, OUTLIERS)


def _get_detector_batches(ledger: DataFrame, detector: str) -> DataFrame:
    return ledger.where(col("detector") == detector).select("batch_id")


def batch_extents(signatures: DataFrame) -> DataFrame:
    """Return each `batch_id` with its `extent`, which increases whenever the batch gains a signature or a repeat."""
    return signatures.groupBy("batch_id").agg(F.sum(col("number") + 1).alias("extent"))


def _prepare_ledger_join(ledger: DataFrame) -> tuple[DataFrame, Column]:
    """Return the ledger with aliased columns and a join condition that matches consumed batches.

    An entry without an extent matches its batch at any extent.
    """
    extent = "extent" if "extent" in ledger.columns else "NULL"
    renamed = ledger.selectExpr(
        "detector", "batch_id AS consumed", f"{extent} AS consumed_extent"
    )
    return renamed, expr(
        "batch_id = consumed AND coalesce(extent <= consumed_extent, true)"
    )


def get_pending_batches(
    signatures: DataFrame, ledger: DataFrame, detector: str
) -> DataFrame:
    """Return the `batch_extents` rows that `detector` has not processed at their current extent.

    A skipped batch is still pending even if later batches have been processed.
    """
    return batch_extents(signatures).join(
        *_prepare_ledger_join(ledger.where(col("detector") == detector)), "left_anti"
    )


def mark_history(df: DataFrame, ledger: DataFrame, detector: str) -> DataFrame:
    """Add an `is_history` flag indicating whether `detector` has processed the row's batch."""
    processed = Lookup(
        _get_detector_batches(ledger, detector)
        .distinct()
        .withColumn("is_history", lit(True)),
        ["batch_id"],
    )
    return processed.join(df, "left").fillna(False, ["is_history"])


def get_fully_consumed_batches(
    signatures: DataFrame, ledger: DataFrame, detectors: Sequence[str] = DETECTORS
) -> DataFrame:
    """Return the `batch_id`s in `signatures` that all `detectors` have processed at their current extent."""
    consumed = batch_extents(signatures).join(
        *_prepare_ledger_join(ledger.where(col("detector").isin(*detectors)))
    )
    detector_counts = consumed.groupBy("batch_id").agg(
        count_distinct("detector").alias("readers")
    )
    return detector_counts.where(col("readers") == len(set(detectors))).select(
        "batch_id"
    )


def summarize_backlog(
    signatures: DataFrame, ledger: DataFrame, detectors: Sequence[str] = DETECTORS
) -> DataFrame:
    """Return one row per detector and pending batch, with the batch's signature counts."""
    batches = signatures.groupBy("batch_id").agg(
        F.min("date_time").alias("date_time"),
        count("*").alias("signatures"),
        *count_by_frequency(),
    )
    per_detector = batches.withColumn("detector", explode(lit(list(detectors))))
    return per_detector.join(ledger, ["detector", "batch_id"], "left_anti")
