"""Extract log templates from the messages of each fault."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    max_by,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from tracesift.defaults import MIN_REPEATS
from tracesift.operators.signatures import has_trace

WILDCARD = "<*>"


def extract_message_templates(
    records: DataFrame, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return one template per exception class, first frame and word count that has at least `min_repeats` messages.

    A space-separated word is kept if more than half of the distinct messages have it in that position, so a single
    atypical message doesn't distort the template. Other positions become wildcards. Words are counted in an
    aggregation, which avoids collecting all of a fault's messages in one task.
    """
    group_cols = ["exception", "first_frame", "word_count"]
    variants = (
        records.where(has_trace() & col("message").isNotNull())
        .groupBy(
            substring_index("stack_trace_01", ":", 1).alias("exception"),
            col("stack_trace_02").alias("first_frame"),
            "message",
        )
        .agg(
            F.min("record_id").alias("first_record_id"),
            count("*").alias("records"),
            lit(1).alias("variants"),
        )
        .withColumn("words", split("message", " "))
        .withColumn("word_count", size("words"))
    )
    totals = [
        F.min("first_record_id").alias("first_record_id"),
        *(F.sum(c).alias(c) for c in ("records", "variants")),
    ]
    has_majority = 2 * F.max("variants") > F.sum("variants")
    template_words = (
        variants.select("*", posexplode_outer("words").alias("position", "word"))
        .groupBy(*group_cols, "position", "word")
        .agg(*totals)
        .groupBy(*group_cols, "position")
        .agg(
            *totals,
            when(has_majority, max_by("word", "variants"))
            .otherwise(WILDCARD)
            .alias("word")
        )
    )
    template = array_join(
        sort_array(collect_list(struct("position", "word")))["word"], " "
    )
    return (
        template_words.where(col("records") >= min_repeats)
        .groupBy("first_record_id", "exception", "first_frame", "records", "variants")
        .agg(template.alias("template"))
    )
