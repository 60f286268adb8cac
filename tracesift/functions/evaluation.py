"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` as a new column that Catalyst won't inline into downstream filters and joins.

    An expensive expression is then evaluated once per row, however often it is referenced, and a constant remains
    usable as a hash join key. The column is produced by a generator, which acts as an optimization barrier.
    """
    return explode_outer(array(expr))
