"""Recover log records from a legacy CSV archive whose schema varies by file.

The archive was written in batches from JSON with an inferred schema. Each file is headerless and contains only the
fields present in its batch, in alphabetical order. The column layout is therefore inferred per file by pattern
matching on the values. Two things cannot be recovered: whitespace trimmed by the legacy writer, and frame numbering
after a stack field that was missing from an entire batch. Rows that may be affected by the latter are flagged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, greatest, posexplode, when

from tracesift.functions.times import TIMESTAMP_PATTERN
from tracesift.operators.lookups import Lookup
from tracesift.schema import LOG_FIELDS, TRACE_FIELDS, string_columns_ddl

INITIAL_COLUMN_COUNT = 64

# Regex for each field type. A column is assigned a type if most of its non-empty values match.
FIELD_PATTERNS = {
    "stamp": rf"\A{TIMESTAMP_PATTERN}\z",
    "level": r"(?i)\A(TRACE|DEBUG|INFO|WARN|WARNING|ERROR|SEVERE|FATAL)\z",
    "word": r"\A\S++\z",
    "exception": r"\A[\w$]++(\.[\w$]++)++(:|\z)",
    "frame": r"\A(at |Caused by|\.\.\. )",
}


def read_old_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each archive row as its source `file` and an array of `cells`.

    The CSV reader needs a fixed column count, so the count is doubled until the second half of every row is null.
    """
    num_cols = INITIAL_COLUMN_COUNT
    while True:
        col_names = [f"cell_{position}" for position in range(num_cols)]
        raw_df = spark.read.csv(
            path,
            string_columns_ddl(col_names),
            multiLine=True,
            lineSep="\n",
            recursiveFileLookup=True,
        )
        if (
            raw_df.where(
                f"coalesce({', '.join(col_names[num_cols // 2 :])}) IS NOT NULL"
            ).count()
            == 0
        ):
            return raw_df.selectExpr(
                "_metadata.file_path AS file",
                f"array({', '.join(col_names[: num_cols // 2])}) AS cells",
            )
        num_cols *= 2


def recover_records(archive_df: DataFrame) -> DataFrame:
    """Add `date_time`, the log fields and a `status` column to the output of `read_old_archive`.

    The status is 'no_log_fields' if all log fields are null (e.g. for a malformed message), 'doubtful' if the layout
    is uncertain because not every field could be mapped to a column in the file, and 'recovered' otherwise.
    """
    field_exprs = [
        f"get(cells, {name}_at) AS {name}" for name in ("date_time", *LOG_FIELDS[:3])
    ]
    frame_exprs = [
        f"IF(trace_at + {depth} <= trace_end, get(cells, trace_at + {depth}), NULL) AS {name}"
        for depth, name in enumerate(TRACE_FIELDS)
    ]
    is_complete = f"""date_time_at < log_level_at AND message_at < multi_thread_id_at
                      AND trace_end - trace_at + 1 = {len(TRACE_FIELDS)} AS is_complete"""
    with_layout_df = Lookup(_infer_column_layouts(archive_df), ["file"]).join(
        archive_df, "left"
    )
    records_df = with_layout_df.selectExpr(
        "file", "cells", *field_exprs, *frame_exprs, is_complete
    )
    status = when(coalesce(*LOG_FIELDS).isNull(), "no_log_fields").when(
        col("is_complete"), "recovered"
    )
    return records_df.withColumn("status", status.otherwise("doubtful")).drop(
        "is_complete"
    )


def _infer_column_layouts(archive_df: DataFrame) -> DataFrame:
    """Infer each field's column index per file, assuming the order date_time, log_level, message, thread, trace."""
    column_types_df = (
        archive_df.select("file", posexplode("cells").alias("position", "cell"))
        .where("cell != ''")
        .groupBy("file", "position")
        .agg(
            *(
                (avg(col("cell").rlike(pattern).cast("int")) > 0.5).alias(kind)
                for kind, pattern in FIELD_PATTERNS.items()
            )
        )
    )
    file_window = Window.partitionBy("file")

    def find_first_position(condition: str) -> Column:
        return F.min(when(expr(condition), col("position"))).over(file_window)

    before_trace = "position < coalesce(trace_at, position + 1)"
    return (
        column_types_df.withColumn("date_time_at", find_first_position("stamp"))
        .withColumn(
            "trace_at",
            coalesce(
                find_first_position("exception"), find_first_position("frame") - 1
            ),
        )
        .withColumn(
            "trace_end",
            greatest(
                "trace_at", F.max(expr("IF(frame, position, NULL)")).over(file_window)
            ),
        )
        .withColumn("level_at", find_first_position("level"))
        .withColumn(
            "message_at",
            find_first_position(
                f"NOT word AND position > coalesce(date_time_at, level_at) AND {before_trace}"
            ),
        )
        .withColumn("log_level_at", expr("IF(level_at > message_at, NULL, level_at)"))
        .withColumn(
            "multi_thread_id_at",
            find_first_position(
                f"NOT level AND position > coalesce(message_at, log_level_at) AND {before_trace}"
            ),
        )
        .select(
            "file",
            "date_time_at",
            "log_level_at",
            "multi_thread_id_at",
            "message_at",
            "trace_at",
            "trace_end",
        )
        .distinct()
    )
