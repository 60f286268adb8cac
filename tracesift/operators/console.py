"""Assemble console lines into multiline log records: a header line plus its continuation lines from the same host."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    flatten,
    last,
    row_number,
    sort_array,
    struct,
    when,
)

from tracesift.defaults import ERROR_MARKER
from tracesift.functions.text import HEADER_FIELDS, parse_console_header
from tracesift.operators.lookups import Lookup
from tracesift.operators.ranking import assign_range_slices
from tracesift.schema import TRACE_FIELDS, string_columns_ddl

# A fragment is a single line or a partially assembled record. Only a fragment with a header can start a record.
FRAGMENT_SCHEMA = (
    f"line_id bigint, host string, arrived_at timestamp, header struct<{string_columns_ddl(HEADER_FIELDS)}>, "
    "frames array<string>, trace_lines bigint"
)
_ORDER = ("arrived_at", "line_id")


def parse_line_fragments(lines: DataFrame, marker: str = ERROR_MARKER) -> DataFrame:
    """Parse each line into a fragment, dropping null, empty and marker-only lines."""
    text = col("line_text")
    is_frame = col("header").isNull()
    return (
        lines.where(~text.isin("", marker))
        .withColumn("header", parse_console_header(text))
        .select(
            "line_id",
            "host",
            "arrived_at",
            "header",
            when(is_frame, array(text)).otherwise(array()).alias("frames"),
            is_frame.cast("bigint").alias("trace_lines"),
        )
    )


def assemble_fragments(
    fragments: DataFrame, source_key: Sequence[str] = ("host",)
) -> DataFrame:
    """Merge each fragment into the latest preceding header per `source_key`, flagging each source's last as `is_last`.

    A merged fragment keeps its first 13 trace lines but counts them all. Fragments before a source's first header are
    merged into one headerless fragment. Lines may be heavily skewed towards one host, so they are processed in range
    slices, each inheriting the last header from the preceding slices.
    """
    sliced = assign_range_slices(fragments, [*source_key, *_ORDER])
    slice_window = Window.partitionBy(*source_key, "slice").orderBy(*_ORDER)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_header = col("header").isNotNull()
    latest_header = last(
        when(is_header, struct("line_id", "place")), ignorenulls=True
    ).over(running_window)
    with_header_id = (
        _get_slice_boundary_headers(sliced, source_key)
        .join(sliced)
        .withColumn("place", row_number().over(slice_window))
        .withColumn("latest", latest_header)
        .withColumn("owner", coalesce("latest.line_id", "inherited"))
    )
    within_frame_limit = expr("place - coalesce(latest.place, 0)") <= len(TRACE_FIELDS)
    leading_fragments = sort_array(
        collect_list(when(within_frame_limit, struct(*_ORDER, "frames")))
    )
    merged = with_header_id.groupBy("owner", *source_key).agg(
        F.min(struct(*_ORDER)).alias("start"),
        first("header", ignorenulls=True).alias("header"),
        F.slice(flatten(leading_fragments["frames"]), 1, len(TRACE_FIELDS)).alias(
            "frames"
        ),
        F.sum("trace_lines").alias("trace_lines"),
        expr("bool_or(owner <=> final_header) AS is_last"),
    )
    return merged.select(
        "start.*", *source_key, "header", "frames", "trace_lines", "is_last"
    )


def _get_slice_boundary_headers(sliced: DataFrame, source_key: Sequence[str]) -> Lookup:
    """For each source and slice, return the last header in preceding slices (`inherited`) and overall (`final_header`)."""
    last_header = F.max(when(col("header").isNotNull(), struct(*_ORDER)))["line_id"]
    window = Window.partitionBy(*source_key).orderBy("slice")
    latest_header = last("last_header", ignorenulls=True)
    summaries = sliced.groupBy(*source_key, "slice").agg(
        last_header.alias("last_header")
    )
    headers = summaries.select(
        *source_key,
        "slice",
        latest_header.over(window.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "inherited"
        ),
        latest_header.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("final_header"),
    )
    return Lookup(headers, [*source_key, "slice"])


def as_log_records(assembled: DataFrame) -> DataFrame:
    """Flatten assembled fragments into the aggregator's input schema, dropping those without a header."""
    frames = [
        f"get(frames, {position}) AS {name}"
        for position, name in enumerate(TRACE_FIELDS)
    ]
    records = assembled.where("header IS NOT NULL")
    return records.selectExpr(
        "line_id", "host", "arrived_at", "header.*", *frames, "trace_lines"
    )


def parse_console_records(lines: DataFrame) -> DataFrame:
    """Parse all log records from a complete table of console lines."""
    return as_log_records(assemble_fragments(parse_line_fragments(lines)))
