"""Synthetic text data for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \x0b\x0c\r",
    "one",
    "Two WORDS",
    "it's they'll  we've!'s 12345 6.7\n\n\nend  ",
    "nul\x00inside \x1c\x1f\x85\xa0 　 spaces",
    "ÉCOLE école İstanbul ΟΔΟΣ é ́x ß",
    "日本語のテキスト、句読点。 🙂👩‍👩‍👧",
    "<|endoftext|> and a<|startoftext|>b",
    "a" * 3000,
    "!" * 700 + "'s " + " " * 900 + "x",
]


def prose(seed: int, words: int, letters: str = "abcdefghijklmnopqrstuvwxyzéñ") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, adding constant `extra_columns` to test for column name collisions."""
    docs_df = create_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.select("*", *(lit("extra").alias(name) for name in extra_columns))
