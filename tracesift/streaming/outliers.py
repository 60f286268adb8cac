"""Detect outliers in the stream of signature rows, using either a frozen model or a model fitted per window."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracesift.defaults import OUTLIER_CLUSTERS, OUTLIER_COUNT, OUTLIER_WINDOW, SEED
from tracesift.functions.text import build_analysis_text
from tracesift.functions.times import parse_timestamp, window_end_millis
from tracesift.operators.backlog import OUTLIERS, mark_history
from tracesift.operators.centres import MODEL_COL
from tracesift.operators.features import fit_tfidf_per_group
from tracesift.operators.kmeans import fit_centres
from tracesift.operators.lookups import Lookup
from tracesift.operators.scores import flag_outliers_per_model
from tracesift.operators.signatures import batch_end
from tracesift.sources.models import ModelStore, OutlierModel
from tracesift.sources.tables import (
    PartitionedTable,
    AppendOnlyTable,
    unique_write_name,
)
from tracesift.streaming.job import SignatureStreamJob, epoch_write_name

_SCORE_SCHEMA = "cluster_id bigint, square_distance double"


class FrozenModelOutlierDetector(SignatureStreamJob):
    """Scores incoming rows with `model`, writing the results to `scores` and the outliers to `outbox`.

    Batches listed in `ledger_entries` for the outlier job are treated as history and skipped.
    """

    costly_rows = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: OutlierModel,
        ledger_entries: DataFrame,
    ):
        super().__init__(spark, folder)
        self.scores = AppendOnlyTable(
            spark,
            f"{folder}/scores",
            f"row_id bigint, {_SCORE_SCHEMA}, is_outlier boolean",
        )
        self.outbox = AppendOnlyTable(
            spark,
            f"{folder}/outbox",
            f"row_id bigint, {_SCORE_SCHEMA}, analysis_text string",
        )
        self._model = model
        self._ledger_entries = ledger_entries

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "row_id", "batch_id", build_analysis_text().alias("analysis_text")
        )

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        write_name = epoch_write_name(epoch_id)
        new_rows = mark_history(batch_df, self._ledger_entries, OUTLIERS).where(
            "NOT is_history"
        )
        self.scores.write(
            write_name, self._model.score(new_rows, ["row_id"], col("analysis_text"))
        )
        outliers = Lookup(self.scores.read(write_name).where("is_outlier"), ["row_id"])
        if not outliers.is_empty:
            self.outbox.write(write_name, outliers.join(batch_df))


class WindowedOutlierDetector(SignatureStreamJob):
    """Fits term weights and centroids per `date_time` window, and flags the rows farthest from their centroids.

    Every row's score is written to `scores`; a window is refitted when it receives more rows. Its outliers are written
    to `outbox`, at most once per row, when a later window has started or the input has ended. Rows without a valid
    timestamp are dropped. All windows in a backlog are fitted together.
    """

    costly_rows = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: timedelta = OUTLIER_WINDOW,
        *,
        clusters: int = OUTLIER_CLUSTERS,
        count: int = OUTLIER_COUNT,
        seed: int = SEED,
    ):
        super().__init__(spark, folder)

        def open_windowed_table(table_name: str, columns_ddl: str) -> PartitionedTable:
            return PartitionedTable(
                spark,
                f"{folder}/{table_name}",
                f"row_id bigint, {columns_ddl}, batch_id bigint",
                "batch_id",
            )

        self.trigger = window_duration
        self.scores = open_windowed_table(
            "scores", f"window_end timestamp, {_SCORE_SCHEMA}, is_outlier boolean"
        )
        self.outbox = open_windowed_table(
            "outbox", f"window_end timestamp, {_SCORE_SCHEMA}, analysis_text string"
        )
        self.models = ModelStore(spark, f"{folder}/models")
        self._seen = open_windowed_table("seen", "analysis_text string")
        self._clusters = clusters
        self._count = count
        self._seed = seed

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window_end = window_end_millis(parse_timestamp(col("date_time")), self.trigger)
        return stream_df.select(
            "row_id",
            window_end.alias("batch_id"),
            build_analysis_text().alias("analysis_text"),
        ).dropna()

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        write_name = epoch_write_name(epoch_id)
        affected_windows = self._seen.append(write_name, batch_df)
        if not affected_windows:
            return
        if not self.scores.has(write_name):
            self.scores.replace(
                write_name, self._flag(write_name, self._seen.read(affected_windows))
            )
        *older_windows, latest_window = self._seen.keys()
        last_unaffected = sorted(set(older_windows).difference(affected_windows))[-1:]
        self._post(write_name, {*affected_windows, *last_unaffected} - {latest_window})

    def finish(self) -> None:
        self._post(unique_write_name("end"), self._seen.keys()[-1:])

    def _flag(self, write_name: str, df: DataFrame) -> DataFrame:
        df = df.withColumn(MODEL_COL, col("batch_id").cast("string"))
        vectors, bucket_rows = fit_tfidf_per_group(
            df, MODEL_COL, ["batch_id", "row_id"], col("analysis_text")
        )
        self.models.bucket_rows.write(write_name, bucket_rows)
        centroids = self.models.fit_once(
            write_name, lambda: fit_centres(vectors, self._clusters, self._seed)
        )
        return flag_outliers_per_model(
            centroids.score(vectors), self._count
        ).withColumn("window_end", batch_end())

    def _post(self, write_name: str, windows: Collection[int]) -> None:
        outliers = self.scores.read(windows).where("is_outlier")
        unsent_outliers = Lookup(
            outliers.join(self.outbox.read(windows), "row_id", "left_anti"),
            ["batch_id", "row_id"],
        )
        if not unsent_outliers.is_empty:
            self.outbox.append(
                write_name, unsent_outliers.join(self._seen.read(windows))
            )
