"""Cluster quality metrics and explanations for rows scored against a single model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from tracesift.defaults import DECIMALS
from tracesift.functions.centre_set import JOINED, SQUARED_ERROR
from tracesift.functions.keys import fingerprint
from tracesift.operators.centres import (
    CLUSTER_KEY,
    MODEL_COL,
    Centres,
    model_column,
    sum_clusters,
    cluster_stat,
)
from tracesift.operators.features import (
    TermWeights,
    count_terms,
    count_tokens,
    explode_entries,
    square_norm,
)
from tracesift.operators.lookups import Lookup
from tracesift.operators.ranking import top_n_per_group
from tracesift.session import materialize

# The rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY of a cluster's row count.
QUANTILE_ACCURACY = 4_000


def cluster_costs(scored: DataFrame, centres: Centres) -> DataFrame:
    """Return each cluster's size, its sum, min and max squared distance, and the model total. Includes empty clusters."""
    distances = scored.select(model_column(scored), "cluster_id", "square_distance")
    clusters = materialize(
        distances.unionByName(centres.clusters(), allowMissingColumns=True)
        .groupBy(*CLUSTER_KEY)
        .agg(
            count("square_distance").alias("members"),
            coalesce(F.sum("square_distance"), lit(0.0)).alias("squared_error"),
            F.min("square_distance").alias("min_distance"),
            F.max("square_distance").alias("max_distance"),
        )
    )
    totals = clusters.groupBy(MODEL_COL).agg(
        F.sum("squared_error").alias("total_squared_error")
    )
    return Lookup(totals, [MODEL_COL]).join(clusters)


def cluster_shares(scored: DataFrame, centres: Centres, period_col: str) -> DataFrame:
    """Return the member count, period and overall shares, and mean distance for each cluster and non-empty period."""
    counts = materialize(
        scored.groupBy(model_column(scored), period_col, "cluster_id").agg(
            count("*").alias("members"), avg("square_distance").alias("mean_distance")
        )
    )
    total_members = coalesce(F.sum("members"), lit(0))
    periods = counts.groupBy(MODEL_COL, period_col).agg(
        total_members.alias("period_rows")
    )
    clusters = counts.unionByName(centres.clusters(), allowMissingColumns=True).groupBy(
        *CLUSTER_KEY
    )
    return (
        periods.join(clusters.agg(total_members.alias("cluster_rows")), MODEL_COL)
        .join(counts, [MODEL_COL, period_col, "cluster_id"], "left")
        .fillna(0, ["members"])
        .select(
            period_col,
            "cluster_id",
            "members",
            expr("members / period_rows AS period_share"),
            (col("cluster_rows") / counts.agg(total_members).scalar()).alias(
                "overall_share"
            ),
            "mean_distance",
        )
    )


def distance_quantiles(scored: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate quantiles of each cluster's distances by merging per-task sketches."""
    quantiles = percentile_approx(
        "square_distance",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    quantile_cols = inline(arrays_zip(lit(list(percentiles)), "quantiles")).alias(
        "percent_point", "square_distance"
    )
    return (
        scored.groupBy("cluster_id")
        .agg(count("*").alias("members"), quantiles.alias("quantiles"))
        .select("cluster_id", "members", quantile_cols)
    )


def silhouettes(assigned: DataFrame) -> DataFrame:
    """Compute each cluster's mean silhouette score under squared Euclidean distance, without pairwise comparisons.

    A row's mean squared distance to a cluster's rows is its squared distance to their mean plus their variance. Adding
    the square root of the variance as an extra dimension reduces this to a squared distance to one centre per cluster.
    """
    assigned = materialize(assigned.select("cluster_id", "buckets", "weights"))
    augmented_centres = Centres.of(_means_with_variance(assigned))
    sizes = Lookup(
        assigned.groupBy(col("cluster_id").alias("own")).agg(
            count("*").alias("members")
        ),
        ["own"],
    )
    distances = augmented_centres.measure(
        assigned.withColumnRenamed("cluster_id", "own"), col("own")
    )
    intra_dist = expr("try_divide(skipped_distance * members, members - 1)")
    inter_dist = col("distance")
    max_dist = greatest(intra_dist, inter_dist)
    is_defined = (
        intra_dist.isNotNull()
        & (inter_dist < float("inf"))
        & (F.round(max_dist, DECIMALS) > 0)
    )
    return (
        sizes.join(distances)
        .groupBy(col("own").alias("cluster_id"), "members")
        .agg(
            avg(
                when(is_defined, (inter_dist - intra_dist) / max_dist).otherwise(0.0)
            ).alias("mean_silhouette")
        )
    )


def _means_with_variance(assigned: DataFrame) -> DataFrame:
    means = materialize(
        sum_clusters(assigned, square_norm()).withColumn(
            "weight", col("total") / cluster_stat(JOINED)
        )
    )
    variance = expr(
        f"sum(CASE WHEN bucket_no = {SQUARED_ERROR} THEN weight WHEN bucket_no >= 0 THEN -weight * weight END)"
    )
    extra_bucket = means.agg(greatest(F.max("bucket_no") + 1, lit(0))).scalar()
    stddevs = means.groupBy("cluster_id").agg(
        sqrt(greatest(variance, lit(0.0))).alias("weight")
    )
    entries = means.where("bucket_no >= 0").select("cluster_id", "bucket_no", "weight")
    return entries.unionByName(stddevs.withColumn("bucket_no", extra_bucket))


def top_terms(
    clustered_tokens: DataFrame, weights: TermWeights, top_n: int = 10
) -> DataFrame:
    """Return each cluster's `top_n` tokens by TF-IDF score (occurrences times term weight)."""
    # Safe to broadcast: the weights have one row per bucket, regardless of data size.
    idf_lookup = broadcast(
        weights.to_frame(clustered_tokens.sparkSession).select("bucket_no", "idf")
    )
    scored = (
        count_tokens(clustered_tokens, ["cluster_id"], weights.buckets)
        .where("token != ''")
        .join(idf_lookup, "bucket_no", "left")
        .select(
            "cluster_id",
            "token",
            "occurrences",
            F.round(expr("occurrences * idf"), DECIMALS).alias("score"),
        )
    )
    return top_n_per_group(scored, ["cluster_id"], [desc("score"), "token"], top_n)


def explain_distances(
    tokenized: DataFrame,
    id_col: str,
    weights: TermWeights,
    centres: Centres,
    top_n: int = 5,
) -> DataFrame:
    """Return the `top_n` buckets that contribute most to each row's distance. Requires `cluster_id` and `tokens`.

    `token` is the row's lexicographically smallest token in the bucket, or null if only the centre has weight there.
    Rows are deduplicated by tokens for the computation, since many duplicates may tie for the same distance.
    """
    keyed = materialize(tokenized.withColumn("text_key", fingerprint(["tokens"])))
    distinct_texts = materialize(
        keyed.select("text_key", "cluster_id", "tokens").dropDuplicates(["text_key"])
    )
    bucket_key = ["text_key", "bucket_no"]
    text_weights = explode_entries(
        weights.apply(count_terms(distinct_texts, weights.buckets)), ["text_key"]
    )
    negated_centres = distinct_texts.join(centres.entries(), "cluster_id").selectExpr(
        *bucket_key, "-weight AS weight"
    )
    bucket_tokens = count_tokens(distinct_texts, ["text_key"], weights.buckets).select(
        *bucket_key, "token"
    )
    contributions = (
        text_weights.unionByName(negated_centres)
        .unionByName(bucket_tokens, allowMissingColumns=True)
        .groupBy(*bucket_key)
        .agg(
            F.min("token").alias("token"),
            F.round(F.pow(F.sum("weight"), 2), DECIMALS).alias("contribution"),
        )
        .where("contribution > 0")
    )
    top_contributions = top_n_per_group(
        contributions, ["text_key"], [desc("contribution"), "bucket_no"], top_n
    )
    return (
        Lookup(top_contributions, ["text_key"])
        .join(keyed.select(id_col, "text_key"))
        .drop("text_key")
    )
