"""Model persistence using plain Parquet tables that any Parquet reader can load."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracesift.operators.centres import MODEL_COL, Centres
from tracesift.operators.features import TermWeights
from tracesift.operators.scores import model_errors, reaches_threshold
from tracesift.schema import CENTROID_ENTRIES_SCHEMA
from tracesift.session import run_concurrently
from tracesift.sources.tables import AppendOnlyTable

TERM_WEIGHTS_SCHEMA = "bucket_no int, bucket_rows bigint, total_rows bigint, idf double"


@dataclass(frozen=True)
class OutlierModel:
    """The term weights, centroids and threshold needed to score new signatures without refitting."""

    weights: TermWeights
    centres: Centres
    threshold: float

    def score(
        self,
        signatures_df: DataFrame,
        keep_cols: list[Column | str],
        text_col: Column | None = None,
    ) -> DataFrame:
        """Return `keep_cols`, `cluster_id`, `square_distance` and `is_outlier` for each row with a feature vector."""
        scored_df = self.centres.assign(
            self.weights.vectorize(signatures_df, keep_cols, text_col)
        ).drop("buckets", "weights")
        return scored_df.withColumn("is_outlier", reaches_threshold(self.threshold))


class ModelStore:
    """Write-once storage for term weights, centroids and error metrics, keyed by training run name."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.weights = AppendOnlyTable(
            spark, f"{folder}/term_weights", TERM_WEIGHTS_SCHEMA
        )
        self.centres = AppendOnlyTable(
            spark,
            f"{folder}/centres",
            f"model string, {CENTROID_ENTRIES_SCHEMA}, members bigint",
        )
        self.errors = AppendOnlyTable(
            spark,
            f"{folder}/errors",
            "model string, members bigint, total_squared_error double",
        )
        self.bucket_rows = AppendOnlyTable(
            spark,
            f"{folder}/bucket_rows",
            "model string, bucket_no int, bucket_rows bigint",
        )
        self._thresholds = AppendOnlyTable(
            spark, f"{folder}/thresholds", "threshold double"
        )

    def save_weights(self, run_name: str, weights: TermWeights) -> None:
        self.weights.write(run_name, weights.to_frame(self._spark))

    def save_centres(self, run_name: str, centroids: Centres) -> None:
        self.centres.write(run_name, centroids.entries())

    def save_errors(self, run_name: str, scored_df: DataFrame) -> None:
        self.errors.write(run_name, model_errors(scored_df))

    def load_weights(self, run_name: str, model_name: str | None = None) -> TermWeights:
        """Load a run's term weights. Pass `model_name` if the run has separate weights per model."""
        if model_name is None:
            return TermWeights.from_frame(self.weights.read(run_name))
        return TermWeights.from_bucket_rows(
            self.bucket_rows.read(run_name).where(col(MODEL_COL) == model_name)
        )

    def load_centres(self, run_name: str) -> Centres:
        return Centres.of(self.centres.read(run_name))

    def fit_once(self, run_name: str, fit_fn: Callable[[], Centres]) -> Centres:
        """Fit and save centroids, or load them if a previous attempt saved them under `run_name`."""
        if self.centres.has(run_name):
            return self.load_centres(run_name)
        centroids = fit_fn()
        self.save_centres(run_name, centroids)
        return centroids

    def has_outlier_model(self, run_name: str) -> bool:
        return all(
            table.has(run_name)
            for table in (self.weights, self.centres, self._thresholds)
        )

    def save_outlier_model(self, run_name: str, model: OutlierModel) -> None:
        run_concurrently(
            self._spark,
            lambda: self.save_weights(run_name, model.weights),
            lambda: self.save_centres(run_name, model.centres),
            lambda: self._thresholds.write(
                run_name,
                self._spark.range(1).withColumn("threshold", lit(model.threshold)),
            ),
        )

    def load_outlier_model(self, run_name: str) -> OutlierModel:
        if not self.has_outlier_model(run_name):
            raise FileNotFoundError(
                f"No model named {run_name!r} beside {self.centres.path}"
            )
        threshold = self._thresholds.read(run_name).first().threshold
        return OutlierModel(
            self.load_weights(run_name), self.load_centres(run_name), threshold
        )
