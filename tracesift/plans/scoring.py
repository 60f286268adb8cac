"""Queries that score signatures against the saved centroids without refitting them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tracesift.functions.keys import fingerprint
from tracesift.functions.text import ALERT_FIELDS, build_analysis_text
from tracesift.functions.times import extract_date_hour
from tracesift.operators import cluster_reports
from tracesift.operators.centres import MODEL_COL, Centres, compute_mean_centres
from tracesift.operators.dense import to_dense_points
from tracesift.operators.features import TermWeights, count_terms, fit_tfidf, tokenize
from tracesift.operators.lookups import Lookup
from tracesift.operators.scores import (
    describe_outliers,
    select_farthest_fraction,
    flag_outliers,
    flag_representatives,
    find_nearest_ties,
)
from tracesift.operators.signatures import is_frequent
from tracesift.session import run_concurrently
from tracesift.sources.inputs import read_input

EMBEDDING_DIMENSIONS = 64


@dataclass(frozen=True)
class Scoring:
    """Scoring inputs: signature rows, their TF-IDF vectors and fitted IDF weights, and the saved centroids."""

    signatures: DataFrame
    vectors: DataFrame
    weights: TermWeights
    centres: Centres

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        keep_cols: Sequence[Column | str] = (),
        only: Column | None = None,
    ) -> "Scoring":
        signatures = read_input(spark, data_dir, "signature_rows", spread=True)
        signatures = signatures if only is None else signatures.where(only)
        (vectors, weights), centres = run_concurrently(
            spark,
            lambda: fit_tfidf(signatures, keep_cols),
            lambda: Centres.of(read_input(spark, data_dir, "preset_centres")),
        )
        return cls(signatures, vectors, weights, centres)

    def assigned(self) -> DataFrame:
        return self.centres.assign(self.vectors)

    def stored_scores(self) -> DataFrame:
        return self.centres.score(self.vectors)


def assign_to_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signature's nearest saved centroid and the squared distance to it."""
    return (
        Scoring.load(spark, data_dir, ["row_id"])
        .assigned()
        .select("row_id", "cluster_id", "square_distance")
    )


def cluster_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the member count and distance statistics per saved centroid, and the within-set sum of squared errors."""
    scoring = Scoring.load(spark, data_dir)
    return cluster_reports.cluster_costs(scoring.assigned(), scoring.centres).drop(
        MODEL_COL
    )


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rare signatures tied for nearest to each saved centroid, flagging one as the representative."""
    scoring = Scoring.load(
        spark,
        data_dir,
        ["row_id", fingerprint(ALERT_FIELDS).alias("line")],
        only=~is_frequent(),
    )
    return find_nearest_ties(scoring.stored_scores(), "row_id", "line")


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five signatures farthest from their saved centroid, including ties, and flag the top outlier."""
    scoring = Scoring.load(spark, data_dir, ["row_id"])
    texts = scoring.signatures.select(
        "row_id", build_analysis_text().alias("analysis_text")
    )
    outliers = describe_outliers(
        flag_outliers(scoring.stored_scores()), texts, ["row_id"]
    )
    return outliers.select(
        "row_id",
        "cluster_id",
        "square_distance",
        "threshold",
        "analysis_text",
        "is_headline",
    )


def per_cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the farthest 1% of each cluster, so that one high-variance cluster doesn't dominate the alerts."""
    return select_farthest_fraction(
        Scoring.load(spark, data_dir, ["row_id"]).stored_scores()
    )


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top ten tokens by TF-IDF score, as a human-readable label for its centroid."""
    tokenized = tokenize(read_input(spark, data_dir, "signature_rows", spread=True), [])
    term_counts = count_terms(tokenized.withColumn("words", col("tokens")))
    weights = TermWeights.fit(term_counts)
    assignments = Centres.of(read_input(spark, data_dir, "preset_centres")).assign(
        weights.apply(term_counts)
    )
    terms = cluster_reports.top_terms(
        assignments.selectExpr("cluster_id", "words AS tokens"), weights
    )
    return terms.select("cluster_id", "place", "token", "occurrences", "score")


def outlier_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hash buckets that contribute most to each outlier's distance, with its tokens in them."""
    scoring = Scoring.load(spark, data_dir, ["row_id"])
    outliers = Lookup(
        flag_outliers(scoring.stored_scores()).where("is_outlier"), ["row_id"]
    )
    tokenized = tokenize(outliers.join(scoring.signatures), ["row_id", "cluster_id"])
    contributions = cluster_reports.explain_distances(
        tokenized, "row_id", scoring.weights, scoring.centres
    )
    return contributions.select("row_id", "place", "bucket_no", "token", "contribution")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's mean silhouette score to measure how well the saved centroids separate signatures."""
    return cluster_reports.silhouettes(Scoring.load(spark, data_dir).assigned())


def cluster_drift_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's hourly share of rows and mean distance to detect drift from the saved centroids."""
    scoring = Scoring.load(spark, data_dir, [extract_date_hour().alias("hour_text")])
    shares = cluster_reports.cluster_shares(
        scoring.assigned(), scoring.centres, "hour_text"
    )
    return shares.withColumnRenamed("period_share", "hour_share")


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's p50, p90, p95 and p99 squared distance, as a basis for outlier thresholds."""
    quantiles = cluster_reports.distance_quantiles(
        Scoring.load(spark, data_dir).assigned(), (50, 90, 95, 99)
    )
    return quantiles.select("cluster_id", "percent_point", "members", "square_distance")


def dense_vector_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score embeddings and flag representatives and outliers, using each label's mean vector as a centroid."""
    points = to_dense_points(
        read_input(spark, data_dir, "embeddings"), "embedding", EMBEDDING_DIMENSIONS
    )
    centres = compute_mean_centres(
        points.where("label IS NOT NULL").withColumn(
            "cluster_id", col("label").cast("bigint")
        )
    )
    flagged = flag_representatives(flag_outliers(centres.score(points)), ["vec_id"])
    return flagged.select(
        "vec_id", "cluster_id", "square_distance", "is_representative", "is_outlier"
    )
