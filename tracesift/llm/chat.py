"""Reply trees turned into training conversations, in built-in functions alone.

A conversation is written as `<turn>role`, a line break, the text and `</turn>` with a line break, for each turn.
Inside roles and texts, `&` and `<` are written as entities, so no text can pass for a control string.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    desc_nulls_last,
    lit,
    octet_length,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tracesift.functions.evaluation import evaluate_once
from tracesift.operators.ranking import top_n_per_group
from tracesift.session import materialize_with_metric

OPEN, CLOSE = "<turn>", "</turn>\n"
TEXT_ENTITIES = {"&": "&amp;", "<": "&lt;"}
ROLE_ENTITIES = {**TEXT_ENTITIES, "\n": "&#10;"}
TRAINED_ROLE = "assistant"


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Conversations given as `conv_id`, `turn`, `role` and `text`, as trees in which each row answers the one before.

    Every row is kept. Null turns come last, and rows of the same turn are ordered by role and text.
    """
    spoken = [coalesce(name, lit("")) for name in ("role", "text")]
    place = row_number().over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), *spoken)
    )
    return turns.select(
        "conv_id", place.alias("message_id"), "role", "text"
    ).selectExpr("*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score")


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_role: str = TRAINED_ROLE
) -> DataFrame:
    """Format the best `branches` root-to-leaf paths of each tree, each as one conversation.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns are ignored. The
    result has `conv_id`, `branch` (from 1), `leaf_id`, the path's mean `score`, the `formatted` text, and `loss_spans`:
    the `start` (from 0) and `length`, in UTF-8 bytes, of each text of `trained_role`.

    Paths without any score rank last, and ties go to the smaller leaf id. Null roles and texts are empty. A message
    whose parent is null or missing is a root; one without a tree or an id, or below a cycle, is on no path. Of rows
    that repeat an id, the first by parent, score, role and text counts. An empty table gives an empty result.
    """
    versions = Window.partitionBy("conv_id", "message_id").orderBy(
        "parent_id", "score", "role", "text"
    )
    unique = (
        messages.select("conv_id", "message_id", "parent_id", "role", "text", "score")
        .where("conv_id IS NOT NULL AND message_id IS NOT NULL")
        .withColumn("version", row_number().over(versions))
        .where("version = 1")
    )
    paths = build_root_to_leaf_paths(unique)
    ranked = paths.groupBy("conv_id", "leaf_id").agg(
        avg(col("score").try_cast("decimal(28, 10)")).alias("mean")
    )
    chosen = top_n_per_group(
        ranked, ["conv_id"], [desc_nulls_last("mean"), "leaf_id"], branches
    )
    steps = (
        paths.drop("score")
        .join(chosen, ["conv_id", "leaf_id"])
        .join(unique, ["conv_id", "message_id"])
    )

    header = concat(lit(OPEN), _escape("role", ROLE_ENTITIES), lit("\n"))
    path = ["conv_id", "leaf_id"]
    so_far = (
        Window.partitionBy(*path)
        .orderBy(desc("height"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = octet_length("body").cast("long")
    span = struct(
        (col("stop") - len(CLOSE) - length).alias("start"), length.alias("length")
    )
    return (
        steps.withColumn("body", _escape("text", TEXT_ENTITIES))
        .withColumn("header", header)
        .withColumn(
            "stop", F.sum(octet_length("header") + length + len(CLOSE)).over(so_far)
        )
        .withColumn("turn", concat("header", "body", lit(CLOSE)))
        .groupBy(*path, "place", "mean")
        .agg(
            array_join(
                sort_array(collect_list(struct("stop", "turn")))["turn"], ""
            ).alias("formatted"),
            sort_array(collect_list(when(col("role") == trained_role, span))).alias(
                "loss_spans"
            ),
        )
        .selectExpr(
            "conv_id",
            "place AS branch",
            "leaf_id",
            "double(mean) AS score",
            "formatted",
            "loss_spans",
        )
    )


def build_root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """For each leaf, a row for every message on its path: `conv_id`, `leaf_id`, `message_id`, `height` and `score`.

    The paths grow upwards from the leaves by self-joins that double their length, so a depth of a thousand takes ten.
    Rows without a `leaf_id` are the jumps: from the message `origin` to its ancestor at the current distance.
    """
    nodes, count = materialize_with_metric(
        messages.select("conv_id", "message_id", "parent_id", "score"), F.count("*")
    )
    replies = nodes.selectExpr(
        "conv_id", "message_id AS origin", "parent_id AS message_id"
    )
    key = ["conv_id", "message_id"]
    first_jumps = replies.join(nodes.drop("parent_id"), key)
    leaves = nodes.join(replies.select(*key).distinct(), key, "left_anti")
    rows = leaves.selectExpr(
        *key, "score", "message_id AS leaf_id", "0L AS height"
    ).unionByName(first_jumps, True)

    distance, jumps_before = 1, count + 1
    while True:
        rows, jumps_left = materialize_with_metric(rows, F.count("origin"))
        # Without a cycle, every doubling leaves fewer messages with an ancestor that far up.
        if jumps_left in (0, jumps_before):
            break
        jumps = rows.where("origin IS NOT NULL").selectExpr(
            "conv_id",
            "origin AS message_id",
            "message_id AS ancestor",
            "score AS ancestor_score",
        )
        lifted = rows.join(jumps, key).selectExpr(
            "conv_id",
            "ancestor AS message_id",
            "ancestor_score AS score",
            "leaf_id",
            f"height + {distance} AS height",
            "origin",
        )
        rows = rows.where("origin IS NULL").unionByName(lifted).hint("rebalance")
        distance, jumps_before = 2 * distance, jumps_left

    paths = rows.where("origin IS NULL").drop("origin")
    rootless = rows.where("origin IS NOT NULL").selectExpr(
        "conv_id", "origin AS leaf_id"
    )
    return (
        paths.join(rootless, ["conv_id", "leaf_id"], "left_anti")
        if jumps_left
        else paths
    )


def parse_formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Add what `formatted` and `loss_spans` hold, unescaped: `turns` with role and text, and `loss_texts`."""

    def parse(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(OPEN) + 1)), "\n", 2)
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    def masked(span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = span["length"].cast("int")
        return _unescape(substring("loss_texts", start, length).cast("string"))

    turns = transform(
        F.filter(split("formatted", CLOSE), lambda turn: turn != ""), parse
    )
    as_bytes = conversations.withColumn(
        "loss_texts", evaluate_once(col("formatted").cast("binary"))
    )
    return as_bytes.withColumns(
        {"turns": turns, "loss_texts": transform("loss_spans", masked)}
    )


def _escape(name: str, entities: dict[str, str]) -> Column:
    text = coalesce(name, lit(""))
    for sign, entity in entities.items():
        text = replace(text, lit(sign), lit(entity))
    return text


def _unescape(text: Column) -> Column:
    for sign, entity in reversed(ROLE_ENTITIES.items()):
        text = replace(text, lit(entity), lit(sign))
    return text
