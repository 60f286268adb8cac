"""Streaming sources backed by Kafka topics or Parquet files."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, raise_error, when
from pyspark.sql.types import StructType

from tracesift.functions.keys import hash_bucket
from tracesift.sources.files import HadoopFileSystem
from tracesift.sources.inputs import is_small
from tracesift.sources.tables import AppendOnlyTable

KAFKA_SCHEME = "kafka://"
MAX_TOPIC_PARTITIONS = 10_000

# Default limit on the total file size per micro-batch, used when a feed does not set `per_trigger`.
MAX_BYTES_PER_TRIGGER = 64 << 30


@dataclass(frozen=True)
class Feed:
    """Source configuration for a streaming job.

    source: `kafka://host:port[,host:port...][?option=value&...]`, or a path or glob of Parquet files.
    topics: comma-separated topic names. Required for Kafka; for file sources, filters on the `topic` column.
    group: the Kafka consumer group ID prefix.
    readers: the minimum number of partitions per micro-batch.
    per_trigger: the maximum number of messages (Kafka) or files per micro-batch.
    """

    source: str
    topics: str | None = None
    group: str | None = None
    readers: int | None = None
    per_trigger: int | None = None

    @property
    def is_kafka(self) -> bool:
        return self.source.startswith(KAFKA_SCHEME)

    @property
    def topic_names(self) -> list[str]:
        return sorted({name.strip() for name in (self.topics or "").split(",")} - {""})

    def kafka_options(self) -> dict[str, str]:
        if not self.topic_names:
            raise ValueError("A Kafka feed needs at least one topic.")
        brokers, _, query_string = self.source.removeprefix(KAFKA_SCHEME).partition("?")
        options = {
            "kafka.bootstrap.servers": brokers,
            "subscribe": ",".join(self.topic_names),
            "groupIdPrefix": self.group,
            "minPartitions": self.readers,
            "maxOffsetsPerTrigger": self.per_trigger,
            **dict(parse_qsl(query_string)),
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def open(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame with the columns of `schema`."""
        if self.is_kafka:
            kafka_df = (
                spark.readStream.format("kafka").options(**self.kafka_options()).load()
            )
            return parse_kafka_records(kafka_df, self.topic_names, schema)
        # The file source requires a directory or glob, so convert a single file path to a glob matching only that file.
        parent, _, name = self.source.rpartition("/")
        path = (
            f"{parent or '.'}/{{{name}}}"
            if HadoopFileSystem(spark, self.source).is_file(self.source)
            else self.source
        )
        rate_limit = (
            {"maxFilesPerTrigger": self.per_trigger}
            if self.per_trigger
            else {"maxBytesPerTrigger": MAX_BYTES_PER_TRIGGER}
        )
        df = spark.readStream.schema(schema).options(**rate_limit).parquet(path)
        if self.topic_names:
            df = df.where(col("topic").isin(self.topic_names))
        return df.repartition(self.readers, df.columns[0]) if self.readers else df

    def is_small(self, spark: SparkSession) -> bool:
        """Return whether the source is a file or directory too small to produce one input split per core."""
        return (
            not self.is_kafka
            and HadoopFileSystem(spark, self.source).exists(self.source)
            and is_small(spark, [self.source])
        )

    def in_parts(
        self, spark: SparkSession, schema: str, num_parts: int, landing_dir: str
    ) -> Iterator["Feed"]:
        """Replay a static table incrementally: each iteration writes one hash bucket to `landing_dir` and yields a feed."""
        df = spark.read.schema(schema).parquet(self.source)
        landing_table = AppendOnlyTable(spark, landing_dir, schema)
        for part in range(num_parts):
            landing_table.write(
                f"part-{part}", df.where(hash_bucket(num_parts, df.columns[0]) == part)
            )
            yield replace(self, source=f"{landing_table.path}/*")


def parse_kafka_records(
    kafka_df: DataFrame, topics: Sequence[str], schema: str
) -> DataFrame:
    """Map Kafka records to ID, topic, host, arrival time and text, using the five column names in `schema`.

    The message key is the host. The ID is unique across the subscribed `topics` and increases within a partition.
    """
    topic_index = array_position(lit(list(topics)), col("topic")) - 1
    partition = when(
        col("partition") < MAX_TOPIC_PARTITIONS, col("partition")
    ).otherwise(
        raise_error(f"A topic may have at most {MAX_TOPIC_PARTITIONS} partitions.")
    )
    return kafka_df.select(
        (col("offset") * len(topics) + topic_index) * MAX_TOPIC_PARTITIONS + partition,
        "topic",
        col("key").cast("string"),
        "timestamp",
        col("value").cast("string"),
    ).toDF(*StructType.fromDDL(schema).names)
