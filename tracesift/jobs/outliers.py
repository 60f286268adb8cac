"""The outlier job: cluster all pending signatures, and raise an SMS alert on those farthest from their centre."""

from pyspark.sql import DataFrame, SparkSession

from tracesift.defaults import OUTLIER_CLUSTERS, OUTLIER_COUNT, SEED
from tracesift.functions.text import build_analysis_text
from tracesift.jobs.detector import Detector
from tracesift.operators.alerts import outlier_alert
from tracesift.operators.backlog import OUTLIERS
from tracesift.operators.centres import Centres
from tracesift.operators.features import fit_tfidf
from tracesift.operators.kmeans import fit_centres
from tracesift.operators.scores import (
    describe_outliers,
    flag_outliers,
    outlier_threshold,
)
from tracesift.schema import ROW_KEY
from tracesift.session import alongside
from tracesift.sources.inputs import repartition_if_small
from tracesift.sources.models import OutlierModel
from tracesift.sources.tables import AppendOnlyTable

_SCORED_SCHEMA = "row_id bigint, item_no int, number bigint, cluster_id bigint, square_distance double"


class OutlierJob(Detector):
    """Writes every row's score to `scores`, and the outliers with their text to `outliers`.

    Rows are clustered regardless of their `number`. Rows with null analysis text are written to `set_aside`.
    """

    name = OUTLIERS
    protocol = "sms"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        clusters: int = OUTLIER_CLUSTERS,
        count: int = OUTLIER_COUNT,
        seed: int = SEED,
        skip_nulls: bool = False,
    ):
        super().__init__(spark, folder)
        self.scores = AppendOnlyTable(
            spark, f"{folder}/scores", f"{_SCORED_SCHEMA}, is_outlier boolean"
        )
        self.outliers = AppendOnlyTable(
            spark,
            f"{folder}/outliers",
            f"{_SCORED_SCHEMA}, threshold double, analysis_text string, is_headline boolean",
        )
        self._clusters = clusters
        self._count = count
        self._seed = seed
        self._text = build_analysis_text(skip_nulls)

    def detect(self, run_id: str, signatures: DataFrame) -> DataFrame:
        vectors, weights = fit_tfidf(
            repartition_if_small(signatures, "row_id"), [*ROW_KEY, "number"], self._text
        )
        with alongside(
            self.spark,
            lambda: self.models.save_weights(run_id, weights),
            lambda: self.set_aside.write(run_id, signatures.where(self._text.isNull())),
        ):
            centres = self.models.fit_once(
                run_id, lambda: fit_centres(vectors, self._clusters, self._seed)
            )
        scored = flag_outliers(centres.score(vectors), self._count)
        with alongside(
            self.spark,
            lambda: self.scores.write(run_id, scored),
            lambda: self.models.save_errors(run_id, scored),
        ):
            texts = signatures.select(*ROW_KEY, self._text.alias("analysis_text"))
            self.outliers.write(run_id, describe_outliers(scored, texts, ROW_KEY))
        return outlier_alert(self.outliers.read(run_id), self.name)


def train_outlier_model(
    history: DataFrame,
    centres: Centres | None = None,
    *,
    clusters: int = OUTLIER_CLUSTERS,
    count: int = OUTLIER_COUNT,
    seed: int = SEED,
) -> OutlierModel:
    """Fit term weights, cluster centres (unless provided) and an outlier threshold on `history`.

    The model flags a row if fewer than `count` rows of `history` are farther from their centre.
    """
    vectors, weights = fit_tfidf(history, [])
    centres = centres or fit_centres(vectors, clusters, seed)
    return OutlierModel(
        weights, centres, outlier_threshold(centres.assign(vectors), count)
    )
