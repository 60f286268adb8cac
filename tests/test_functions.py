"""Tests for column expressions and the numerical routines that run on executors."""

from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql.functions import col, lit, timestamp_millis

from tests import brute_force as brute
from tests.compare import assert_rows_equal, assert_dataframes_equal
from tracesift.functions import sparse, times
from tracesift.functions.centre_groups import CentroidGroupIndex
from tracesift.functions.centre_set import (
    FEW_CENTROIDS_THRESHOLD,
    MANY_CENTROIDS_THRESHOLD,
    CentroidSet,
)
from tracesift.functions.keys import fingerprint
from tracesift.functions.text import tokens
from tracesift.functions.wordings import TemplateSearch
from tracesift.operators.features import (
    explode_entries,
    fit_tfidf,
    fit_tfidf_per_group,
    unpack_sparse_vectors,
    with_token_bucket,
)

TEXTS = [
    "A  b",
    "\tat X ",
    "a\nb\x0bc\fd\re",
    "",
    "  ",
    "É\xa0x\u3000y",
    "ΟΔΟΣ İ",
    "a b b",
    "😀 a",
]


def test_tokens_match_mllib(spark):
    texts_df = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    expected_df = Tokenizer(inputCol="text", outputCol="words").transform(texts_df)
    assert_dataframes_equal(
        texts_df.withColumn("words", tokens(col("text"))), expected_df
    )


def test_tokenization_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr"))
    try:
        assert_rows_equal(
            spark.range(1).select(tokens(lit("INFO É"))), [(["info", "é"],)]
        )
    finally:
        locale.setDefault(original_locale)


def test_tokens_hash_to_expected_buckets(spark):
    expected = {"error": 2207, "at": 9162, "": 3372, "é": 7903}
    assert expected == {token: brute.bucket(token) for token in expected}
    assert_rows_equal(
        with_token_bucket(
            spark.createDataFrame([(token,) for token in expected], "token string")
        ),
        expected.items(),
    )


def test_tfidf_vectors_match_mllib(spark, both_plans):
    texts_df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    tokens_df = Tokenizer(inputCol="text", outputCol="words").transform(texts_df)
    tf_df = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=10_000
    ).transform(tokens_df)
    expected_df = unpack_sparse_vectors(
        IDF(inputCol="counts", outputCol="scaled").fit(tf_df).transform(tf_df), "scaled"
    )
    expected_df = explode_entries(expected_df, ["id"])
    assert_dataframes_equal(
        explode_entries(fit_tfidf(texts_df, ["id"], col("text"))[0], ["id"]),
        expected_df,
    )

    groups_df = texts_df.withColumn("part", lit("one")).union(
        texts_df.limit(3).withColumn("part", lit("two"))
    )
    group_vectors_df = fit_tfidf_per_group(groups_df, "part", ["id"], col("text"))[
        0
    ].where("part = 'one'")
    assert group_vectors_df.count() == len(TEXTS)
    assert_dataframes_equal(explode_entries(group_vectors_df, ["id"]), expected_df)


def test_windows_and_timestamps_use_utc(spark):
    dst_instants = [
        datetime(2025, 3, 9, 2, 30, 0, 999_999),
        datetime(2025, 11, 2, 4, 0),
    ]
    instants = [*dst_instants, datetime(1969, 12, 31, 23, 59, 59, 5)]
    df = spark.createDataFrame(
        pa.table({"time": pa.array(instants, pa.timestamp("us", "UTC"))})
    )
    window_end = timestamp_millis(
        times.window_end_millis("time", timedelta(seconds=120))
    )
    formatted_df = df.select(times.format_timestamp("time").alias("stamp"), window_end)
    assert_rows_equal(
        formatted_df.withColumn("parsed", times.parse_timestamp(col("stamp"))),
        [
            (
                "2025-03-09 02:30:00.999",
                datetime(2025, 3, 9, 2, 32),
                datetime(2025, 3, 9, 2, 30, 0, 999_000),
            ),
            (
                "2025-11-02 04:00:00.000",
                datetime(2025, 11, 2, 4, 2),
                datetime(2025, 11, 2, 4, 0),
            ),
            (
                "1969-12-31 23:59:59.000",
                datetime(1970, 1, 1),
                datetime(1969, 12, 31, 23, 59, 59),
            ),
        ],
    )


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        "2025-02-30 01:00:00.000",
        "2025-01-01 24:00:00.000",
        "2025-01-01 01:00:60.000",
    ]
    texts += [" 2025-01-01 01:00:00.000", ""]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert df.where(times.parse_timestamp(col("text")).isNotNull()).isEmpty()


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    keys = list(
        product(
            [None, "", "a", "b", "ab", "\x00\x00\x00\x00", "\x01\x00\x00\x00"], repeat=3
        )
    )
    df = spark.createDataFrame(keys * 2, "a string, b string, c string")
    assert df.select(fingerprint(["a", "b", "c"])).distinct().count() == len(keys)


def to_sparse_vectors(matrix: np.ndarray) -> sparse.SparseVectors:
    row_indices, buckets = np.nonzero(matrix)
    return sparse.SparseVectors.from_entries(
        len(matrix), row_indices, buckets, matrix[row_indices, buckets]
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(
    st.integers(1, 900),
    st.integers(1, 400),
    st.sampled_from([0.0, 0.02, 0.3, 1.0]),
    st.integers(0, 99),
)
def test_nearest_centroid_matches_dense_computation(
    num_rows, num_centroids, density, seed
):
    rng = np.random.default_rng(seed)
    # Small integers produce many exact ties, and the distribution is heavily skewed towards a few buckets.
    probs = density ** np.linspace(0.1, 2, 60)
    queries, centroids = (
        rng.integers(-2, 3, (n, 60)) * (rng.random((n, 60)) < probs) * 1.0
        for n in (num_rows, num_centroids)
    )
    distances = brute.pairwise_squared_distances(queries, centroids)
    labels, min_distances, _ = sparse.nearest(
        to_sparse_vectors(queries), to_sparse_vectors(centroids)
    )
    assert labels.tolist() == distances.argmin(axis=1).tolist()
    assert np.allclose(min_distances, distances.min(axis=1))
    assert (
        TemplateSearch(to_sparse_vectors(queries), to_sparse_vectors(centroids))
        .nearest()[0]
        .tolist()
        == labels.tolist()
    )
    assert (
        CentroidGroupIndex(to_sparse_vectors(centroids))
        .nearest(to_sparse_vectors(queries))[0]
        .tolist()
        == labels.tolist()
    )

    unique_vectors, inverse_indices = to_sparse_vectors(queries).distinct()
    assert len(unique_vectors) == len(np.unique(queries, axis=0))
    assert np.array_equal(
        unique_vectors.take(inverse_indices).dense(np.arange(60), 60), queries
    )


def test_template_search_is_exact_and_prunes_most_pairs():
    rng = np.random.default_rng(3)
    templates = rng.integers(0, 2, (12, 20))[rng.integers(0, 12, 2300)]
    points = np.hstack([templates, 3.0 * (rng.random((2300, 500)) < 0.004)])
    queries, centroids = points[:2000], points[2000:]
    distances = brute.pairwise_squared_distances(queries, centroids)
    search = TemplateSearch(to_sparse_vectors(queries), to_sparse_vectors(centroids))
    labels, min_distances = search.nearest()
    assert labels.tolist() == distances.argmin(axis=1).tolist() and np.allclose(
        min_distances, distances.min(axis=1)
    )
    assert search.measured < distances.size / 20


def test_group_index_is_exact_and_prunes_most_pairs_across_templates():
    rng = np.random.default_rng(4)
    templates = 4.0 * np.eye(40).repeat(5, axis=1)[rng.integers(0, 40, 1900)]
    points = np.hstack([templates, 2.0 * (rng.random((1900, 60)) < 0.05)])
    queries, centroids = points[:300], points[300:]
    distances = (
        (queries**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * queries @ centroids.T
    )
    index = CentroidGroupIndex(to_sparse_vectors(centroids))
    labels, min_distances = index.nearest(to_sparse_vectors(queries))
    assert labels.tolist() == distances.argmin(axis=1).tolist() and np.allclose(
        min_distances, distances.min(axis=1)
    )
    assert index.measured < distances.size / 8


def test_per_group_tfidf_fits_weights_across_all_slices(spark, monkeypatch):
    monkeypatch.setattr("tracesift.operators.features.SLICE_ROWS", 20)
    df = spark.range(120).selectExpr(
        "id", "IF(id < 9, 'few', NULL) AS part", "concat(id % 7, ' a ', id) AS text"
    )
    vectors_df = fit_tfidf_per_group(df, "part", ["id"], col("text"))[0].where(
        "part IS NULL"
    )
    expected_df = fit_tfidf(df.where("part IS NULL"), ["id"], col("text"))[0]
    assert_dataframes_equal(
        explode_entries(vectors_df, ["id"]), explode_entries(expected_df, ["id"])
    )


def test_centroid_set_of_any_size_returns_nearest_and_breaks_ties_by_lowest_id():
    rng = np.random.default_rng(5)
    # The centroids have no entries in the trailing buckets, and one query is the zero vector.
    queries = np.vstack([rng.integers(0, 3, (200, 12)), np.zeros(12)])
    for count in (
        FEW_CENTROIDS_THRESHOLD,
        MANY_CENTROIDS_THRESHOLD - 1,
        3 * MANY_CENTROIDS_THRESHOLD,
    ):
        centroids = rng.integers(0, 3, (count, 12)) * (np.arange(12) < 6) * 1.0
        centroid_set = CentroidSet(
            7 * np.arange(count),
            np.zeros(count, np.int64),
            to_sparse_vectors(centroids),
        )
        ids, min_distances, _ = centroid_set.match(
            to_sparse_vectors(queries), pa.nulls(len(queries), pa.int64())
        )
        distances = brute.pairwise_squared_distances(queries, centroids)
        assert ids.tolist() == (7 * distances.argmin(axis=1)).tolist() and np.allclose(
            min_distances, distances.min(axis=1)
        )


def test_group_index_prunes_most_pairs_within_one_frequent_template():
    rng = np.random.default_rng(7)
    points = np.hstack([np.ones((4000, 5)), np.zeros((4000, 1500))])
    points[np.arange(4000)[:, None], rng.integers(5, 1505, (4000, 4))] = 3.0
    queries, centroids = points[:2000], points[2000:]
    distances = (
        (queries**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * queries @ centroids.T
    )
    index = CentroidGroupIndex(to_sparse_vectors(centroids))
    labels, min_distances = index.nearest(to_sparse_vectors(queries))
    assert labels.tolist() == distances.argmin(axis=1).tolist() and np.allclose(
        min_distances, distances.min(axis=1)
    )
    assert index.measured < distances.size / 10
