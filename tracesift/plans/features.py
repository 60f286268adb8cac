"""Queries that expose each stage of the pipeline from signature text to TF-IDF vector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tracesift.operators.features import (
    TermWeights,
    count_terms,
    explode_entries,
    fit_tfidf,
    find_hash_collisions,
    tokenize,
    unpack_sparse_vectors,
)
from tracesift.session import new_scratch_path
from tracesift.sources.inputs import read_input
from tracesift.sources.models import ModelStore


def signature_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercase tokens of each signature's analysis text, with their positions."""
    return _tokenized(spark, data_dir).select(
        "row_id", posexplode("tokens").alias("token_no", "token")
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signature's term counts across the 10,000 hash buckets."""
    entries = explode_entries(
        unpack_sparse_vectors(count_terms(_tokenized(spark, data_dir)), "counts"),
        ["row_id"],
    )
    return entries.selectExpr(
        "row_id", "bucket_no", "CAST(weight AS bigint) AS term_count"
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the inverse document frequency of every bucket, and return the saved weights."""
    model_store = ModelStore(spark, new_scratch_path(spark, "model"))
    model_store.save_weights(
        "signatures", TermWeights.fit(count_terms(_tokenized(spark, data_dir)))
    )
    return model_store.weights.read()


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each signature's sparse TF-IDF vector, the input to all clustering."""
    vectors, _ = fit_tfidf(
        read_input(spark, data_dir, "signature_rows", spread=True), ["row_id"]
    )
    return explode_entries(vectors, ["row_id"])


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the buckets with hash collisions, to help decide whether there are enough buckets."""
    return find_hash_collisions(_tokenized(spark, data_dir))


def _tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize(
        read_input(spark, data_dir, "signature_rows", spread=True), ["row_id"]
    )
