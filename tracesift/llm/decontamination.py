"""Find benchmark passages in documents by Wu-Manber multi-pattern search. The documents are never shuffled."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    sort_array,
    struct,
)

from tracesift.llm.kernels.arrays import (
    to_list_array,
    byte_view,
    list_view,
    merge_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_uint64_windows,
)
from tracesift.llm.kernels.wu_manber import PatternSet
from tracesift.llm.tasks import WorkerCache, columns_except, with_fields
from tracesift.operators.ranking import running_totals
from tracesift.session import materialize, materialize_with_metric

WINDOW_WORDS = 13
WORDS_PER_HIT = 20
PART_BYTES = 8 << 20

SPACE = ord(" ")

# Words consist of digits, letters and non-ASCII bytes. All other bytes map to spaces, and A-Z is lowercased.
NORMALIZATION_ALPHABET = (string.digits + string.ascii_letters).encode() + bytes(
    range(128, 256)
)
NORMALIZATION_TABLE = bytes(
    value if value in NORMALIZATION_ALPHABET else SPACE for value in range(256)
).lower()

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `contaminated` to `docs`, replacing any columns with those names.

    A window is an n-gram of `window_words` words from a benchmark item (`item_id`, `text`), or the whole item if it
    is shorter. A word in a document's `text` counts as one hit if any matching window covers it, regardless of
    overlaps. `item_ids` holds the distinct ids of the matched items as sorted strings. A document is contaminated if
    at least one in `words_per_hit` of its words is a hit.

    Null and empty texts have no words and produce no windows. Items with a null id count towards hits but are omitted
    from `item_ids`. Rows are evaluated independently, including duplicates, with no length limit. Either input may be
    empty.

    The benchmark is broadcast in parts of at most `part_bytes` plus one item, with one document scan per part.
    """
    scanned = _scan(
        docs, benchmark, window_words, part_bytes, columns_except(docs, RESULT_COLUMNS)
    )
    return scanned.withColumn("contaminated", _is_contaminated(words_per_hit)).select(
        "doc.*", *RESULT_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows of `docs` that `with_contamination` would flag, and return the rest unchanged."""
    scanned = _scan(docs, benchmark, window_words, PART_BYTES, columns_except(docs, []))
    return scanned.where(~_is_contaminated(words_per_hit)).select("doc.*")


def _is_contaminated(words_per_hit: int) -> Column:
    return (col("n_hit") > 0) & (words_per_hit * col("n_hit") >= col("n_words"))


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    part_bytes: int,
    passthrough_cols: list[Column],
) -> DataFrame:
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .where("text != ''")
        .distinct()
    )
    sized_items = items.selectExpr(
        "*", "0 AS benchmark", "octet_length(text) + 16 AS bytes"
    )
    parts = running_totals(
        sized_items, ["benchmark"], ["item_id", "text"], ["bytes"]
    ).selectExpr("item_id", "text", f"(bytes_so_far - bytes) DIV {part_bytes} AS part")
    parts, last_part = materialize_with_metric(parts, F.max("part"))

    empty_array = array().cast("array<int>")
    df = docs.select(
        struct(*passthrough_cols).alias("doc"),
        empty_array.alias("starts"),
        empty_array.alias("stops"),
    )
    df = df.withColumn("item_ids", array().cast("array<string>"))
    for part in range((last_part or 0) + 1):
        items = parts.where(col("part") == part).drop("part").toArrow()
        patterns = WorkerCache(
            docs.sparkSession, _BenchmarkPatterns, items, window_words
        )
        df = _scan_part(materialize(df) if part else df, patterns)
    return df


def _scan_part(df: DataFrame, patterns: WorkerCache) -> DataFrame:
    schema = "n_words long, n_hit long, starts array<int>, stops array<int>, found array<string>"
    scanned = with_fields(
        df,
        schema,
        lambda *columns: patterns.get().scan(*columns),
        "doc.text",
        "starts",
        "stops",
    )
    return scanned.withColumn(
        "item_ids", sort_array(array_union("item_ids", array_compact("found")))
    )


class _NormalizedTexts:
    """Texts normalized and concatenated into one string, with exactly one space before and after each word."""

    def __init__(self, texts: pa.Array):
        data, offsets = byte_view(texts)
        bounds = offsets.tolist()
        joined = b" ".join(
            [
                b"",
                *(data[start:stop].data for start, stop in zip(bounds, bounds[1:])),
                b"",
            ]
        )
        normalized = np.frombuffer(joined.translate(NORMALIZATION_TABLE), np.uint8)
        is_space = normalized == SPACE
        keep_mask = np.append(True, ~(is_space[1:] & is_space[:-1]))
        collapsed = normalized[keep_mask]
        self.text = to_uint64_windows(collapsed)
        self.spaces = np.flatnonzero(collapsed == SPACE)
        text_bounds = offsets + np.arange(len(offsets))
        text_bounds -= np.searchsorted(np.flatnonzero(~keep_mask), text_bounds, "right")
        self.offsets = np.searchsorted(self.spaces, text_bounds)


class _BenchmarkPatterns:
    """Search patterns for the windows of one benchmark part. Each pattern starts and ends with a space."""

    def __init__(self, items: pa.Table, window_words: int):
        self._ids = items["item_id"].combine_chunks()
        words = _NormalizedTexts(items["text"].combine_chunks())
        word_counts = np.diff(words.offsets)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
        )
        self._items = np.repeat(np.arange(len(word_counts)), window_counts)
        self._widths = np.minimum(word_counts, window_words)[self._items]
        starts = concat_ranges(words.offsets[:-1], window_counts)
        self._patterns = PatternSet(
            words.text, words.spaces[starts], words.spaces[starts + self._widths] + 1
        )

    def scan(
        self, texts: pa.Array, prev_starts: pa.Array, prev_stops: pa.Array
    ) -> tuple:
        """Merge the matched word spans in `texts` with those from previous parts, and list the matched items."""
        words = _NormalizedTexts(texts)
        (starts, offsets), (stops, _) = list_view(prev_starts), list_view(prev_stops)
        # Pack the row index into the high 32 bits so that the spans of all rows can be merged in one sort.
        rows = offsets_to_parent_indices(offsets) << 32
        starts = rows + starts
        stops = rows + stops
        matches = np.zeros(0, np.int64)
        for positions, windows in self._patterns.occurrences(words.text):
            first_word = np.searchsorted(words.spaces, positions)
            rows = np.searchsorted(words.offsets, first_word, "right") - 1
            in_bounds = first_word + self._widths[windows] <= words.offsets[rows + 1]
            rows = rows[in_bounds]
            windows = windows[in_bounds]
            first_word = (rows << 32) + first_word[in_bounds] - words.offsets[rows]
            starts, stops = merge_spans(
                np.append(starts, first_word),
                np.append(stops, first_word + self._widths[windows]),
            )
            matches = np.union1d(matches, (rows << 32) + self._items[windows])

        row_bounds = np.arange(len(texts) + 1) << 32
        span_offsets = np.searchsorted(starts, row_bounds)
        return (
            np.diff(words.offsets),
            np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
            to_list_array(starts.astype(np.int32), span_offsets),
            to_list_array(stops.astype(np.int32), span_offsets),
            to_list_array(
                self._ids.take(matches.astype(np.int32)),
                np.searchsorted(matches, row_bounds),
            ),
        )
