"""Column expressions for building and tokenising signature text and parsing console lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    collate,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    split,
    struct,
    substring_index,
    when,
)

from tracesift.defaults import ERROR_MARKER
from tracesift.functions.times import TIMESTAMP_PATTERN

# Fields shown in alerts, and fields used for clustering.
ALERT_FIELDS = (
    "date_time",
    "log_level",
    "multi_thread_id",
    "message",
    "stack_trace_01",
    "stack_trace_02",
)
ANALYSIS_FIELDS = ("message", "stack_trace_01", "stack_trace_02")

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# Console header format: timestamp, level, thread in brackets, and the remainder as the message.
HEADER_PATTERN = rf"(?s)\A{TIMESTAMP_PATTERN} ([^ ]+) \[([^\]]*)\] (.*)\z"
HEADER_FIELDS = ("log_level", "multi_thread_id", "message")


def _joined(fields: Sequence[str], skip_nulls: bool) -> Column:
    return concat_ws(" ", *fields) if skip_nulls else expr(" || ' ' || ".join(fields))


def build_alert_text(skip_nulls: bool = False) -> Column:
    """Format a signature as an alert line. A null field makes the line null, unless `skip_nulls` is set."""
    return _joined(ALERT_FIELDS, skip_nulls)


def build_analysis_text(skip_nulls: bool = False) -> Column:
    """Build the input text for clustering. Dots become spaces so that qualified class names split into tokens."""
    return replace(_joined(ANALYSIS_FIELDS, skip_nulls), lit("."), lit(" "))


def tokens(text: Column) -> Column:
    """Lowercase `text` and split it on each ASCII whitespace character.

    Leading and repeated separators produce empty tokens and trailing ones do not, as in MLlib's `Tokenizer`.
    Unlike `Tokenizer`, this returns null for null input and does not depend on the JVM locale.
    """
    lowered = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    words = split(rtrim(lowered, lit(ASCII_WHITE_SPACE)), r"\s")
    return when(text.rlike(r"\A\s++\z"), array().cast("array<string>")).otherwise(words)


def extract_fault_fields() -> tuple[Column, Column]:
    """Return a fault's key columns: `exception_class` (the exception line up to any colon) and `first_frame`."""
    exception_class = substring_index("stack_trace_01", ":", 1)
    return exception_class.alias("exception_class"), col("stack_trace_02").alias(
        "first_frame"
    )


def mask_digits(message: Column | str) -> Column:
    """Replace each run of digits in `message` with '#', so lines that differ only in ids compare equal."""
    return regexp_replace(message, "[0-9]+", "#")


def error_code(line: Column | str, marker: str = ERROR_MARKER) -> Column:
    """Extract the first `marker` followed by digits, including the digits, or null if there is no match."""
    return regexp_substr(line, lit(f"{re.escape(marker)}[0-9]+"))


def parse_console_header(line: Column) -> Column:
    """Parse `line` into a struct of level, thread and message, or null if it does not start a log record."""
    fields = [
        regexp_extract(line, HEADER_PATTERN, group).alias(name)
        for group, name in enumerate(HEADER_FIELDS, 1)
    ]
    return when(line.rlike(HEADER_PATTERN), struct(*fields))
