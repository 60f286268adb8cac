"""Report which faults a digest covers and which it misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, expr

from tracesift.functions.text import extract_fault_fields
from tracesift.operators.lookups import Lookup
from tracesift.schema import ROW_KEY


def coverage_by_fault(signatures: DataFrame, decisions: DataFrame) -> DataFrame:
    """Summarize a single digest's `decisions` for each fault in its `signatures`.

    `status` is the first match among 'frequent', 'represented', 'hidden' and 'unclustered'. A fault is hidden if it
    appears only in clusters represented by other faults. Its `stand_in_row_id` is then the representative of the
    cluster with the largest number of its rows.
    """
    fault_key = ["exception_class", "first_frame"]
    row_decisions = decisions.select(
        *ROW_KEY, "frequent", "cluster_id", "is_representative"
    )
    representatives = Lookup(
        row_decisions.where("is_representative").selectExpr(
            "cluster_id", "row_id AS stand_in"
        ),
        ["cluster_id"],
    )
    cluster_counts = (
        signatures.select(*ROW_KEY, *extract_fault_fields())
        .join(row_decisions, list(ROW_KEY))
        .groupBy(*fault_key, "frequent", "cluster_id")
        .agg(
            F.min("row_id").alias("row_id"),
            count("*").alias("rows"),
            bool_or("is_representative").alias("leads"),
        )
    )
    fault_counts = (
        representatives.join(cluster_counts, "left")
        .groupBy(*fault_key)
        .agg(
            F.min("row_id").alias("first_row_id"),
            expr("sum(IF(frequent, rows, 0)) AS frequent_rows"),
            expr("sum(IF(frequent, 0, rows)) AS rare_rows"),
            expr("sum(IF(cluster_id IS NULL, 0, rows)) AS clustered_rows"),
            count_if("leads").alias("representatives"),
            expr("sum(IF(leads, rows, 0)) AS represented_rows"),
            expr(
                "min_by(stand_in, struct(-rows, stand_in)) FILTER (WHERE stand_in IS NOT NULL) AS stand_in"
            ),
        )
    )
    status_expr = """CASE WHEN frequent_rows > 0 THEN 'frequent' WHEN representatives > 0 THEN 'represented'
                     WHEN clustered_rows > 0 THEN 'hidden' ELSE 'unclustered' END AS status"""
    coverage = fault_counts.selectExpr(
        "first_row_id", *fault_counts.drop("first_row_id").columns, status_expr
    )
    return coverage.withColumn(
        "stand_in_row_id", expr("IF(status = 'hidden', stand_in, NULL)")
    ).drop("stand_in")
