"""Readers for input tables, each stored as a `<table>.parquet` file or directory under a data directory."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tracesift.schema import INPUT_SCHEMAS
from tracesift.sources.files import HadoopFileSystem

# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 << 20


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def is_small(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Return whether `paths` are too few and too small to produce one input split per core."""
    cores = spark.sparkContext.defaultParallelism
    return (
        len(paths) < cores
        and sum(HadoopFileSystem(spark, path).size(path) for path in paths)
        <= cores * MIN_SPLIT_BYTES
    )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of `df`."""
    return sum(
        HadoopFileSystem(df.sparkSession, path).size(path)
        for path in map(unquote, df.inputFiles())
    )


def repartition_if_small(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Return large inputs unchanged."""
    spark = df.sparkSession
    if is_small(spark, [unquote(uri) for uri in df.inputFiles()]):
        return df.repartition(spark.sparkContext.defaultParallelism, partition_col)
    return df


def read_input(
    spark: SparkSession, data_dir: str, table_name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema. Set `spread` to repartition small inputs before parsing or tokenising."""
    df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )
    return repartition_if_small(df, df.columns[0]) if spread else df
