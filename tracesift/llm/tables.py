"""Readers for the corpus tables in a data directory, and the train/holdout split of documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tracesift.sources.inputs import input_path, repartition_if_small


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with all its columns, inferring the schema from its files."""
    return spark.read.parquet(input_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few files to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
