"""Recovery drills that inject a failure into a job and restart it, and an audit of the aggregator's output counts."""

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tracesift.operators.signatures import batch_end
from tracesift.sources.feeds import Feed
from tracesift.streaming.aggregator import Aggregator
from tracesift.streaming.job import StreamJob
from tracesift.streaming.loader import SignatureLoader


class PlannedStop(Exception):
    """Raised deliberately to fail a job before its micro-batch is committed."""


class FailingAggregator(Aggregator):
    """An aggregator that fails after writing its first batches to both CSV folders, but before writing to the store."""

    def publish(
        self, write_name: str, signatures: DataFrame, batch_ids: list[int]
    ) -> None:
        raise PlannedStop(
            f"Recovery drill: stopping before {write_name} reaches the signature store."
        )


class FailingLoader(SignatureLoader):
    """A loader that fails between its first append and Spark's checkpoint commit, so that the append is retried."""

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        super().process(batch_df, epoch_id)
        raise PlannedStop(f"Recovery drill: stopping after micro-batch {epoch_id}.")


def run_restart_drill(
    failing_job: StreamJob, recovery_job: StreamJob, feed: Feed, parts: int = 2
) -> None:
    """Deliver a table in unordered `parts`: the first to `failing_job`, and the rest to `recovery_job`.

    Both jobs must use the same folder.
    """
    part_feeds = feed.in_parts(
        recovery_job.spark,
        recovery_job.input_schema,
        parts,
        f"{recovery_job.folder}/inbox",
    )
    try:
        failing_job.catch_up(next(part_feeds))
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    for part_feed in part_feeds:
        recovery_job.catch_up(part_feed)
    recovery_job.finish()


def audit_batch_counts(job: Aggregator) -> DataFrame:
    """Return per-batch counts for each output: archived records, and signature rows with their summed `number`."""
    output_dfs = [
        job.archive.read().selectExpr("batch_id", "1 AS archived_records"),
        job.signature_csv.read().selectExpr(
            "batch_id", "1 AS csv_signatures", "number AS csv_number"
        ),
        job.store.read().selectExpr(
            "batch_id", "1 AS parquet_signatures", "number AS parquet_number"
        ),
    ]
    count_cols = (
        "archived_records",
        "csv_signatures",
        "parquet_signatures",
        "csv_number",
        "parquet_number",
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        output_dfs,
    )
    return combined_df.groupBy(batch_end()).agg(
        *(coalesce(F.sum(col_name), lit(0)).alias(col_name) for col_name in count_cols)
    )
