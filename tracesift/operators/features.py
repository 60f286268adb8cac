"""Hashed TF-IDF text vectors, computed in the JVM. Only per-group weights are applied in Arrow tasks.

A vector is stored as two array columns of equal length: `buckets` in ascending order, and their `weights`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    unwrap_udt,
    when,
    zip_with,
)

from tracesift.defaults import NUM_BUCKETS
from tracesift.functions.evaluation import evaluate_once
from tracesift.functions.keys import hash_bucket
from tracesift.functions.sparse import SparseVectors
from tracesift.functions.text import build_analysis_text, tokens
from tracesift.operators.lookups import Lookup
from tracesift.session import materialize, materialize_with_metric

# Sentinel bucket added to every row, so the document frequency aggregation also yields the total row count.
ROW_COUNT_BUCKET = -1

SLICE_ROWS = 50_000


def tokenize(
    df: DataFrame, keep_cols: Sequence[Column | str], text: Column | None = None
) -> DataFrame:
    """Return `keep_cols` and `tokens` for rows with non-null `text`, which defaults to the signature analysis text."""
    texts = df.select(
        *keep_cols,
        (build_analysis_text() if text is None else text).alias("source_text"),
    )
    texts = texts.where("source_text IS NOT NULL")
    return texts.withColumn("tokens", evaluate_once(tokens(col("source_text")))).drop(
        "source_text"
    )


def count_terms(tokenized: DataFrame, buckets: int = NUM_BUCKETS) -> DataFrame:
    """Replace `tokens` with `counts`, an MLlib vector of term frequencies per hash bucket."""
    return (
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=buckets)
        .transform(tokenized)
        .drop("tokens")
    )


def with_token_bucket(df: DataFrame, buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add the `bucket_no` of each row's `token`. SQL's `hash` uses another Murmur3 variant and would not match."""
    term_counts = count_terms(df.withColumn("tokens", array("token")), buckets)
    return term_counts.withColumn("bucket_no", unwrap_udt("counts")["indices"][0]).drop(
        "counts"
    )


def unpack_sparse_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Replace a column of sparse MLlib vectors with `buckets` and `weights`."""
    fields = unwrap_udt(vector_col)
    return df.withColumns(
        {"buckets": fields["indices"], "weights": fields["values"]}
    ).drop(vector_col)


def explode_entries(vectors: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode each vector into one row per stored entry, with `keep_cols`, `bucket_no` and `weight`."""
    return vectors.select(
        *keep_cols,
        inline(arrays_zip("buckets", "weights")).alias("bucket_no", "weight"),
    )


def count_bucket_rows(
    term_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute document frequency (`bucket_rows`) per group and `bucket_no`. `ROW_COUNT_BUCKET` gives the group size."""
    bucket_no = explode(
        array_append(unwrap_udt("counts")["indices"], ROW_COUNT_BUCKET)
    ).alias("bucket_no")
    return (
        term_counts.select(*group_cols, bucket_no)
        .groupBy(*group_cols, "bucket_no")
        .agg(count("*").alias("bucket_rows"))
    )


def idf() -> Column:
    """Return the inverse document frequency of a bucket, computed from `total_rows` and `bucket_rows`."""
    return expr("ln((total_rows + 1) / (bucket_rows + 1))")


@dataclass(frozen=True)
class TermWeights:
    """Document frequency per bucket. Memory use depends on the number of buckets, not on the data size."""

    total_rows: int
    bucket_rows: np.ndarray

    @classmethod
    def fit(cls, term_counts: DataFrame, buckets: int = NUM_BUCKETS) -> TermWeights:
        return cls.from_bucket_rows(count_bucket_rows(term_counts), buckets)

    @classmethod
    def from_bucket_rows(
        cls, bucket_rows: DataFrame, buckets: int = NUM_BUCKETS
    ) -> TermWeights:
        """Build the weights from the `count_bucket_rows` output for a single group."""
        table = bucket_rows.toArrow()
        doc_freqs = np.zeros(buckets + 1, np.int64)
        doc_freqs[table["bucket_no"].to_numpy()] = table["bucket_rows"].to_numpy()
        return cls(int(doc_freqs[ROW_COUNT_BUCKET]), doc_freqs[:buckets])

    @classmethod
    def from_frame(cls, df: DataFrame) -> TermWeights:
        table = df.toArrow().sort_by("bucket_no")
        return cls(table["total_rows"][0].as_py(), table["bucket_rows"].to_numpy())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return `bucket_no`, `bucket_rows`, `total_rows` and `idf` for every bucket, including unused ones."""
        doc_freqs = spark.createDataFrame(
            pa.table({"tallies": [self.bucket_rows], "total_rows": [self.total_rows]})
        )
        exploded = doc_freqs.select(
            posexplode("tallies").alias("bucket_no", "bucket_rows"), "total_rows"
        )
        return exploded.withColumn("idf", idf())

    @property
    def buckets(self) -> int:
        return len(self.bucket_rows)

    def apply(self, term_counts: DataFrame) -> DataFrame:
        """Replace `counts` with the unnormalised TF-IDF vector. Zero weights are kept as explicit entries."""
        idf_vector = DenseVector(np.log((self.total_rows + 1) / (self.bucket_rows + 1)))
        scaled = ElementwiseProduct(
            scalingVec=idf_vector, inputCol="counts", outputCol="scaled"
        ).transform(term_counts)
        return unpack_sparse_vectors(scaled.drop("counts"), "scaled")

    def vectorize(
        self,
        df: DataFrame,
        keep_cols: Sequence[Column | str],
        text: Column | None = None,
    ) -> DataFrame:
        """Return `keep_cols` and the TF-IDF vector for rows with non-null text. Supports streaming DataFrames."""
        return self.apply(count_terms(tokenize(df, keep_cols, text), self.buckets))


def fit_tfidf(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    text: Column | None = None,
    buckets: int = NUM_BUCKETS,
) -> tuple[DataFrame, TermWeights]:
    """Fit term weights on rows with non-null text, including duplicates, and return the vectors and weights."""
    term_counts = materialize(count_terms(tokenize(df, keep_cols, text), buckets))
    weights = TermWeights.fit(term_counts, buckets)
    return weights.apply(term_counts), weights


def fit_tfidf_per_group(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    text: Column | None = None,
    buckets: int = NUM_BUCKETS,
) -> tuple[DataFrame, DataFrame]:
    """Fit TF-IDF separately for each group, and return the vectors and the underlying `count_bucket_rows` output.

    `key_cols` uniquely identify a row. There may be many groups, so their weights stay in a DataFrame. Each group is
    split into slices of bounded size, and each slice is cogrouped with a copy of the group's weights.
    """
    term_counts = materialize(
        count_terms(tokenize(df, [group_col, *key_cols], text), buckets)
    )
    total_rows = F.max("bucket_rows").over(Window.partitionBy(group_col))
    doc_freqs = count_bucket_rows(term_counts, [group_col]).withColumn(
        "total_rows", total_rows
    )
    is_row_count = col("bucket_no") == ROW_COUNT_BUCKET
    doc_freqs = doc_freqs.withColumn("slices", ceil(col("total_rows") / SLICE_ROWS))
    doc_freqs, num_rows = materialize_with_metric(
        doc_freqs, F.sum(when(is_row_count, col("total_rows")))
    )
    num_partitions = max(
        (num_rows or 0) // (2 * SLICE_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )

    sliced = (
        Lookup(doc_freqs.where(is_row_count).select(group_col, "slices"), [group_col])
        .join(unpack_sparse_vectors(term_counts, "counts"))
        .withColumn("slice", hash_bucket(col("slices"), *key_cols))
        .repartition(num_partitions, group_col, "slice")
        .groupBy(group_col, "slice", *key_cols)
        .agg(
            *(
                flatten(collect_list(name)).alias(name)
                for name in ("buckets", "weights")
            )
        )
    )
    slice_ids = expr("explode(sequence(0, slices - 1)) AS slice")
    idf_df = doc_freqs.where(~is_row_count).select(
        col(group_col).alias(group_col), slice_ids, "bucket_no", idf().alias("idf")
    )

    def apply_idf(tf_table: pa.Table, idf_table: pa.Table) -> pa.Table:
        idf_vector = np.zeros(buckets)
        tf = SparseVectors.from_arrow(tf_table["buckets"], tf_table["weights"])
        idf_vector[idf_table["bucket_no"].to_numpy()] = idf_table["idf"].to_numpy()
        order = np.argsort(tf.owners() * buckets + tf.buckets, kind="stable")
        tfidf = SparseVectors(
            tf.offsets, tf.buckets[order], (tf.weights * idf_vector[tf.buckets])[order]
        )
        key_table = tf_table.select([group_col, *key_cols])
        return pa.table(
            [*key_table.columns, *tfidf.to_arrow()],
            [group_col, *key_cols, "buckets", "weights"],
        )

    cogrouped = sliced.groupBy(group_col, "slice").cogroup(
        idf_df.repartition(num_partitions, group_col, "slice").groupBy(
            group_col, "slice"
        )
    )
    vectors = materialize(
        cogrouped.applyInArrow(apply_idf, sliced.drop("slice").schema.toNullable())
    )
    return vectors, doc_freqs.select(group_col, "bucket_no", "bucket_rows")


def square_norm() -> Column:
    return aggregate("weights", lit(0.0), lambda acc, weight: acc + weight * weight)


def similarity_sort_key() -> Column:
    """Return a sort key of the vector's buckets in ascending order of weight.

    Low-weight buckets are common terms, so texts with the same template sort together even if they contain different ids.
    """
    return sort_array(arrays_zip("weights", "buckets"))["buckets"]


def scale_to_unit_length(vectors: DataFrame) -> DataFrame:
    """Scale each vector to unit L2 norm. Zero vectors have no direction and are dropped."""
    # Compute the norm outside the lambda, where it would be re-evaluated for every weight.
    norms = array_repeat(sqrt(square_norm()), size("weights"))
    nonzero_vectors = vectors.where(exists("weights", lambda weight: weight != 0))
    return nonzero_vectors.withColumn(
        "weights", zip_with("weights", norms, lambda weight, norm: weight / norm)
    )


def count_tokens(
    tokenized: DataFrame, group_cols: Sequence[str] = (), buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return `occurrences` and `bucket_no` per group and `token`. Each token is hashed once per group."""
    grouped = tokenized.select(*group_cols, explode("tokens").alias("token")).groupBy(
        *group_cols, "token"
    )
    return with_token_bucket(grouped.agg(count("*").alias("occurrences")), buckets)


def find_hash_collisions(tokenized: DataFrame, buckets: int = NUM_BUCKETS) -> DataFrame:
    """Return the buckets shared by multiple distinct tokens, each with its most frequent token."""
    return (
        count_tokens(tokenized, buckets=buckets)
        .groupBy("bucket_no")
        .agg(
            count("*").alias("distinct_tokens"),
            F.sum("occurrences").alias("occurrences"),
            F.min(struct(-col("occurrences"), "token"))["token"].alias("top_token"),
            F.max("occurrences").alias("top_occurrences"),
        )
        .where("distinct_tokens > 1")
    )
