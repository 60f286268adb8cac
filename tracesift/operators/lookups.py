"""Join lookup tables to large DataFrames whose join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from tracesift.session import (
    BROADCAST_LOOKUP_BYTES,
    materialize,
    materialize_with_metric,
)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"right_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


class Lookup:
    """A materialized lookup table whose estimated size determines the join strategy."""

    def __init__(self, lookup_df: DataFrame, join_keys: Sequence[str]):
        row_bytes = expr(
            f"octet_length(CAST(struct(*) AS string)) + {16 * len(lookup_df.columns)}"
        )
        materialized, size_bytes = materialize_with_metric(
            lookup_df.withColumn("row_bytes", row_bytes), F.sum("row_bytes")
        )
        self.facts = materialized.drop("row_bytes")
        self.keys = list(join_keys)
        self.size_bytes = size_bytes or 0

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table with null-safe equality, without shuffling a hot key into a single task.

        Small tables are broadcast. Otherwise each row is salted with its partition id, and lookup rows are replicated
        only to the salts where their key occurs: a hot key keeps its input distribution, and a single-row key needs
        only one copy.
        """
        if self.size_bytes <= BROADCAST_LOOKUP_BYTES.of(df.sparkSession):
            return null_safe_join(df, broadcast(self.facts), self.keys, how)
        salted = materialize(df.withColumn("salt", spark_partition_id()))
        salted_keys = salted.select(*self.keys, "salt").distinct()
        replicated_lookup = null_safe_join(
            salted_keys, self.facts.hint("merge"), self.keys
        )
        return null_safe_join(
            salted, replicated_lookup.hint("merge"), [*self.keys, "salt"], how
        ).drop("salt")
