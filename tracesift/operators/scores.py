"""Find outliers and cluster representatives among rows with a `cluster_id` and a `square_distance`.

These operators scan their input more than once, so it should be materialized or cheap to recompute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, struct

from tracesift.defaults import OUTLIER_COUNT
from tracesift.operators.centres import CLUSTER_KEY, MODEL_COL, model_column
from tracesift.operators.lookups import Lookup
from tracesift.operators.ranking import order_statistic, top_n_per_group


def outlier_threshold(scored: DataFrame, n: int = OUTLIER_COUNT) -> float:
    """Return the `n`-th largest squared distance, or 0.0 if there are fewer than `n` rows."""
    top_rows = scored.select("square_distance").orderBy(desc("square_distance")).take(n)
    return top_rows[-1].square_distance if len(top_rows) == n else 0.0


def reaches_threshold(threshold: Column | float) -> Column:
    return col("square_distance") >= threshold


def flag_outliers(scored: DataFrame, n: int = OUTLIER_COUNT) -> DataFrame:
    """Add `is_outlier`, true for the `n` farthest rows across all clusters. Ties can flag more than `n` rows."""
    return scored.withColumn(
        "is_outlier", reaches_threshold(outlier_threshold(scored, n))
    )


def flag_outliers_per_model(scored: DataFrame, n: int = OUTLIER_COUNT) -> DataFrame:
    """Add `is_outlier` as in `flag_outliers`, with a separate threshold for each `model`."""
    top_rows = top_n_per_group(
        scored.select(MODEL_COL, "square_distance"),
        [MODEL_COL],
        [desc("square_distance")],
        n,
    )
    thresholds = Lookup(
        top_rows.groupBy(MODEL_COL).agg(F.min("square_distance").alias("threshold")),
        [MODEL_COL],
    )
    return (
        thresholds.join(scored)
        .withColumn("is_outlier", reaches_threshold(col("threshold")))
        .drop("threshold")
    )


def describe_outliers(
    flagged: DataFrame, texts: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join the outliers to `texts`, and add their `threshold` and an `is_headline` flag for the farthest one.

    Texts are joined on `join_keys` last, to avoid carrying them through the pipeline with the vectors.
    """
    outliers = Lookup(flagged.where("is_outlier").drop("is_outlier"), join_keys)
    sort_key = struct((-col("square_distance")).alias("nearness"), *join_keys)
    stats = outliers.facts.agg(
        struct(
            F.min("square_distance").alias("least"), F.min(sort_key).alias("headline")
        )
    )
    enriched = outliers.join(texts).withColumn("extremes", stats.scalar())
    label_cols = {
        "threshold": col("extremes.least"),
        "is_headline": sort_key == col("extremes.headline"),
    }
    return enriched.withColumns(label_cols).drop("extremes")


def select_farthest_fraction(scored: DataFrame, denominator: int = 100) -> DataFrame:
    """Return the farthest 1/`denominator` of each cluster, rounded up and including ties, with its `threshold`."""
    thresholds = order_statistic(
        scored,
        ["cluster_id"],
        "square_distance",
        lambda row_count: row_count - ceil(row_count / denominator) + 1,
    ).withColumnRenamed("square_distance", "threshold")
    return (
        Lookup(thresholds, ["cluster_id"])
        .join(scored)
        .where(reaches_threshold(col("threshold")))
    )


def flag_representatives(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `cluster_rows`, and `is_representative` for the row nearest each centre. The lowest `keys` break ties."""
    scored = scored.withColumn(MODEL_COL, model_column(scored))
    sort_key = struct("square_distance", *keys)
    stats = scored.groupBy(*CLUSTER_KEY).agg(
        count("*").alias("cluster_rows"), F.min(sort_key).alias("nearest")
    )
    flagged = (
        Lookup(stats, CLUSTER_KEY)
        .join(scored)
        .withColumn("is_representative", sort_key == col("nearest"))
    )
    return flagged.drop("nearest")


def find_nearest_ties(scored: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Return the rows at each cluster's minimum distance, with their count in `tied_rows` and the lowest id `chosen`.

    Rows are deduplicated on `content_col`, keeping the lowest id.
    """
    join_keys = ["cluster_id", "square_distance"]
    minima = Lookup(
        scored.groupBy("cluster_id").agg(
            F.min("square_distance").alias("square_distance")
        ),
        join_keys,
    )
    tied = (
        minima.join(scored, "left_semi")
        .groupBy(*join_keys, content_col)
        .agg(F.min(id_col).alias(id_col))
    )
    tie_stats = tied.groupBy("cluster_id").agg(
        count("*").alias("tied_rows"), F.min(id_col).alias("lowest")
    )
    return (
        Lookup(tie_stats, ["cluster_id"])
        .join(tied.select(id_col, *join_keys))
        .select(
            id_col,
            *join_keys,
            "tied_rows",
            (col(id_col) == col("lowest")).alias("chosen")
        )
    )


def model_errors(scored: DataFrame) -> DataFrame:
    """Return each model's row count (`members`) and within-set sum of squared errors (`total_squared_error`)."""
    return scored.groupBy(model_column(scored)).agg(
        count("*").alias("members"),
        F.sum("square_distance").alias("total_squared_error"),
    )
