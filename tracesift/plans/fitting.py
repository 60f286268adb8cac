"""Queries that fit cluster centres to the signatures and use them to detect outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, sequence

from tracesift.defaults import NUM_BUCKETS, OUTLIER_CLUSTERS, SEED
from tracesift.jobs.outliers import OutlierJob, train_outlier_model
from tracesift.operators.backlog import OUTLIERS, mark_history
from tracesift.operators.centres import CLUSTER_KEY, MODEL_COL
from tracesift.operators.cluster_reports import cluster_costs
from tracesift.operators.features import fit_tfidf, scale_to_unit_length
from tracesift.operators.kmeans import (
    deduplicate_points,
    fit_centres,
    fit_variants,
    refine_centres,
)
from tracesift.operators.lookups import Lookup
from tracesift.operators.scores import flag_outliers, flag_outliers_per_model
from tracesift.plans.scoring import Scoring
from tracesift.session import alongside, materialize, new_scratch_path
from tracesift.sources.inputs import input_path, read_input
from tracesift.sources.models import ModelStore
from tracesift.streaming.aggregator import run_aggregator

K_VALUES = (1, 2, 3, 5, 10, 20)
SEEDS = tuple(range(SEED, SEED + 5))
SCORE_COLUMNS = ("cluster_id", "square_distance", "is_outlier")


def detect_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outlier job on the pending signatures, and return each row's cluster, distance and outlier flag."""
    job = OutlierJob(spark, new_scratch_path(spark, "outliers"))
    job.ledger.start_from(read_input(spark, data_dir, "detector_ledger"))
    job.run(
        input_path(data_dir, "signature_rows"),
        read_input(spark, data_dir, "alert_endpoints"),
    )
    return job.scores.read().select("row_id", *SCORE_COLUMNS)


def logs_to_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw JSON messages into signatures, then run the outlier job on the aggregator's store."""
    work_dir = new_scratch_path(spark, "logs")
    aggregator = run_aggregator(
        spark, input_path(data_dir, "log_messages"), None, work_dir, "replay"
    )
    job = OutlierJob(spark, work_dir)
    job.run(aggregator.store.path, read_input(spark, data_dir, "alert_endpoints"))
    return job.scores.read().selectExpr(
        "row_id AS message_id", "item_no", "number", *SCORE_COLUMNS
    )


def fit_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save three centres, and return all their coordinates with each cluster's size and squared error."""
    vectors, weights = fit_tfidf(_read_signatures(spark, data_dir), [])
    model_store = _create_model_store(spark)
    with alongside(spark, lambda: model_store.save_weights("signatures", weights)):
        centres = fit_centres(vectors, OUTLIER_CLUSTERS)
    with alongside(spark, lambda: model_store.save_centres("signatures", centres)):
        costs = cluster_costs(centres.assign(vectors), centres)
    return (
        costs.withColumn("bucket_no", explode(sequence(lit(0), lit(NUM_BUCKETS - 1))))
        .join(
            model_store.centres.read().drop("members"),
            [*CLUSTER_KEY, "bucket_no"],
            "left",
        )
        .selectExpr(
            "cluster_id",
            "bucket_no",
            "coalesce(weight, 0D) AS weight",
            "members",
            "squared_error",
        )
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save models with 1 to 20 centres in shared passes over the data, and compare their squared errors."""
    vectors, _ = fit_tfidf(_read_signatures(spark, data_dir), [])
    variants = {str(k): (k, SEED) for k in K_VALUES}
    centres = _create_model_store(spark).fit_once(
        "cluster_counts", lambda: fit_variants(vectors, variants)
    )
    costs = cluster_costs(
        centres.assign(_replicate_per_value(vectors, "k", K_VALUES)), centres
    ).where("members > 0")
    return costs.selectExpr(
        "CAST(model AS int) AS k",
        "cluster_id",
        "members",
        "squared_error",
        "total_squared_error",
    )


def outlier_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with five seeds, and return per-seed predictions and vote counts for every row that any model flags."""
    vectors, _ = fit_tfidf(_read_signatures(spark, data_dir), ["row_id"])
    variants = {str(seed): (OUTLIER_CLUSTERS, seed) for seed in SEEDS}
    centres = _create_model_store(spark).fit_once(
        "seeds", lambda: fit_variants(vectors, variants)
    )
    predictions = flag_outliers_per_model(
        centres.score(_replicate_per_value(vectors, "seed", SEEDS))
    )
    votes = (
        predictions.where("is_outlier")
        .groupBy("row_id")
        .agg(count("*").cast("int").alias("votes"))
    )
    with_votes = Lookup(votes, ["row_id"]).join(predictions)
    return with_votes.selectExpr(
        "seed", "row_id", "square_distance", "is_outlier AS flagged", "votes"
    )


def train_then_score_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the consumed signatures, then reload it and score all signatures."""
    signatures = mark_history(
        _read_signatures(spark, data_dir),
        read_input(spark, data_dir, "detector_ledger"),
        OUTLIERS,
    )
    model_store = _create_model_store(spark)
    model_store.save_outlier_model(
        "history", train_outlier_model(signatures.where("is_history"))
    )
    return model_store.load_outlier_model("history").score(
        signatures, ["row_id", "is_history"]
    )


def unit_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among unit-length vectors, so that scores reflect wording rather than text length."""
    vectors = scale_to_unit_length(
        fit_tfidf(_read_signatures(spark, data_dir), ["row_id"])[0]
    )
    return flag_outliers(fit_centres(vectors, OUTLIER_CLUSTERS).score(vectors))


def refine_preset_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the saved centres to keep cluster ids stable, then save and return the refined centres."""
    scoring = Scoring.load(spark, data_dir)
    result = refine_centres(
        materialize(deduplicate_points(scoring.vectors)), scoring.centres
    )
    model_store = _create_model_store(spark)
    model_store.save_centres("refined", result.centres)
    entries = model_store.centres.read().where("weight != 0")
    return entries.select(
        "cluster_id",
        "bucket_no",
        "weight",
        "members",
        lit(result.iterations).alias("rounds"),
    )


def _read_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "signature_rows", spread=True)


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_scratch_path(spark, "model"))


def _replicate_per_value(
    vectors: DataFrame, param: str, values: Sequence[int]
) -> DataFrame:
    """Replicate the vectors for each value of the hyperparameter `param`, using the value as the model name."""
    return vectors.withColumn(param, explode(lit(list(values)))).withColumn(
        MODEL_COL, col(param).cast("string")
    )
