"""Update term weights and centroids incrementally as signatures arrive, without refitting on all earlier rows."""

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lag, lit

from tracesift.defaults import NUM_BUCKETS
from tracesift.functions.times import extract_date_hour
from tracesift.operators.centres import Centres, sum_clusters
from tracesift.operators.features import (
    ROW_COUNT_BUCKET,
    TermWeights,
    count_bucket_rows,
    count_terms,
    idf,
    tokenize,
)
from tracesift.schema import CENTROID_ENTRIES_SCHEMA
from tracesift.session import alongside, materialize, materialize_with_metric
from tracesift.sources.tables import PartitionedTable
from tracesift.streaming.job import SignatureStreamJob, epoch_write_name

HOUR_COL = "hour"


def _open_hourly_table(
    job: SignatureStreamJob, table_name: str, schema: str
) -> PartitionedTable:
    return PartitionedTable(
        job.spark,
        f"{job.folder}/{table_name}",
        f"{schema}, {HOUR_COL} string",
        HOUR_COL,
    )


def _hour_partition_key(hour: Column | str) -> Column:
    """Prefix the hour string with a letter, since a partition value can't be an empty string."""
    return concat(lit("h"), hour).alias(HOUR_COL)


class RunningTermWeights(SignatureStreamJob):
    """Maintains hourly `snapshots` of the term weights over all rows up to and including each hour.

    To handle late rows, a micro-batch rewrites the snapshots from its earliest hour onward; older ones are untouched.
    """

    costly_rows = True

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        super().__init__(spark, folder)
        schema = "hour_text string, bucket_no int, bucket_rows bigint, total_rows bigint, idf double"
        self.snapshots = _open_hourly_table(self, "snapshots", schema)
        self._buckets = buckets

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_terms(
            tokenize(stream_df, [extract_date_hour().alias("hour_text")]), self._buckets
        )

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        increments, first_hour = materialize_with_metric(
            count_bucket_rows(batch_df, ["hour_text"]),
            F.min(_hour_partition_key("hour_text")),
        )
        if first_hour is not None:
            totals = self._accumulate(
                increments.unionByName(self._stored_increments(first_hour))
            )
            self.snapshots.replace(
                epoch_write_name(epoch_id), totals.where(col(HOUR_COL) >= first_hour)
            )

    def _stored_increments(self, first_hour: str) -> DataFrame:
        """Return the full counts of the last snapshot before `first_hour`, and the deltas of each later snapshot."""
        hours = self.snapshots.keys()
        snapshots = self.snapshots.read(
            hours[max(bisect_left(hours, first_hour) - 1, 0) :]
        )
        row_counts = snapshots.selectExpr(
            "hour_text", f"{ROW_COUNT_BUCKET} AS bucket_no", "total_rows AS bucket_rows"
        ).distinct()
        previous_count = lag("bucket_rows", default=0).over(
            Window.partitionBy("bucket_no").orderBy("hour_text")
        )
        return (
            snapshots.select(*row_counts.columns)
            .union(row_counts)
            .withColumn("bucket_rows", col("bucket_rows") - previous_count)
        )

    def _accumulate(self, increments: DataFrame) -> DataFrame:
        """Compute cumulative counts and IDF by hour. Exploding each hour's row count to every bucket also fills gaps."""
        is_row_count = col("bucket_no") == ROW_COUNT_BUCKET
        row_counts = increments.where(is_row_count).selectExpr(
            "hour_text",
            f"explode(sequence(0, {self._buckets - 1})) AS bucket_no",
            "bucket_rows AS total_rows",
        )
        count_cols = ("bucket_rows", "total_rows")
        cumulative_window = Window.partitionBy("bucket_no").orderBy("hour_text")
        return (
            increments.where(~is_row_count)
            .unionByName(row_counts, allowMissingColumns=True)
            .groupBy("hour_text", "bucket_no")
            .agg(
                *(
                    F.sum(F.sum(col_name)).over(cumulative_window).alias(col_name)
                    for col_name in count_cols
                )
            )
            .where("bucket_rows > 0")
            .select("*", idf().alias("idf"), _hour_partition_key("hour_text"))
        )


class RunningCentroids(SignatureStreamJob):
    """Updates centroids hour by hour, and writes each row's cluster and squared distance to `scores`.

    Each row is assigned to the nearest centroid as of the start of its hour. A centroid is the mean of its initial
    position, counted once, and all rows ever assigned to it. `snapshots` holds the centroids and member counts after
    each hour. A late row changes the centroids of all subsequent hours, so those hours are rescored.
    """

    costly_rows = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: TermWeights,
        starting_entries: DataFrame,
    ):
        super().__init__(spark, folder)
        self.scores = _open_hourly_table(
            self, "scores", "row_id bigint, cluster_id bigint, square_distance double"
        )
        self.snapshots = _open_hourly_table(
            self, "snapshots", f"{CENTROID_ENTRIES_SCHEMA}, members bigint"
        )
        self._seen = _open_hourly_table(
            self, "seen", "row_id bigint, buckets array<int>, weights array<double>"
        )
        self._weights = weights
        self._starting_entries = starting_entries.withColumn("members", lit(1))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._weights.vectorize(
            stream_df, ["row_id", _hour_partition_key(extract_date_hour())]
        )

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        affected_hours = self._seen.append(epoch_write_name(epoch_id), batch_df)
        if not affected_hours:
            return
        hours, centroids = self._seen.keys(), None
        for hour_index in range(hours.index(affected_hours[0]), len(hours)):
            write_name = f"{epoch_write_name(epoch_id)}-hour-{hour_index}"
            if not self.snapshots.has(write_name):
                if centroids is None:
                    centroids = Centres.of(
                        self.snapshots.read([hours[hour_index - 1]])
                        if hour_index
                        else self._starting_entries
                    )
                centroids = self._follow(write_name, hours[hour_index], centroids)

    def _follow(self, write_name: str, hour: str, centroids: Centres) -> Centres:
        """Score one hour against its starting `centroids`, then save and return the updated centroids."""
        assignments = materialize(centroids.assign(self._seen.read([hour])))
        with alongside(
            self.spark,
            lambda: self.scores.replace(write_name, assignments, arranged=True),
        ):
            updated_centroids = centroids.move(
                sum_clusters(assignments, col("square_distance")), keep_members=True
            )
        self.snapshots.replace(
            write_name,
            updated_centroids.entries().withColumn(HOUR_COL, lit(hour)),
            arranged=True,
        )
        return updated_centroids
