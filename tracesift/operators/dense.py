"""Convert dense vectors, such as embeddings, to the input format of the centre operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, forall, lit, sequence


def to_dense_points(df: DataFrame, vector_col: str, dimensions: int) -> DataFrame:
    """Replace the array column `vector_col` with `buckets` and double-precision `weights`.

    Only rows with exactly `dimensions` values, all finite, are kept.
    """
    all_finite = forall(
        vector_col, lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    return (
        df.where((array_size(vector_col) == dimensions) & all_finite)
        .withColumn("buckets", sequence(lit(0), lit(dimensions - 1)))
        .withColumn("weights", col(vector_col).cast("array<double>"))
        .drop(vector_col)
    )
