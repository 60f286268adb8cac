"""Byte-level BPE encoding in overlapping chunks, and decoding.

Long texts are split into overlapping chunks, which are pre-tokenised independently across tasks. A chunk may start
in the middle of a pre-token, but once it shares a boundary with the previous chunk, their later boundaries agree.
Chunks are aligned at that first shared boundary, and the resulting segments are encoded in parallel.
"""

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    flatten,
    lag,
    lead,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from tracesift.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    byte_view,
    list_view,
    lengths_to_offsets,
    slice_by_weight,
    slice_by_bytes,
)
from tracesift.llm.kernels.byte_pairs import BytePairEncoder
from tracesift.llm.kernels.word_cache import WordCache
from tracesift.llm.tasks import WorkerCache, concat_and_release, with_fields

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pattern may look this many characters past a pre-token, so boundaries closer to a chunk's end are unreliable.
LOOKAHEAD = 4

# Batch sizes within a task: bytes of text for encoding, and token ids for decoding.
ENCODED_AT_ONCE = 3 << 20
DECODED_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which are also the token ids, and a pre-tokenisation pattern.

    The pattern must have no capturing groups, and its matches must fully cover any text.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a file with one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row of `docs`, identical to encoding its `text` without chunking.

    Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. There are no special tokens. If a
    pre-token spans an entire overlap, its document is encoded as a single segment. Null and duplicate `doc_id`
    values are preserved; other columns are ignored. Empty input gives an empty result.
    """
    if not LOOKAHEAD < overlap <= chunk_chars:
        raise ValueError(f"overlap must be above {LOOKAHEAD} and at most chunk_chars")
    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    is_long = octet_length("text") > chunk_chars + overlap
    pattern = vocabulary.pattern
    cache = WorkerCache(
        docs.sparkSession,
        lambda ranks: WordCache(BytePairEncoder(ranks).encode),
        dict(vocabulary.ranks),
    )

    def encode(chunks: pa.Array, starts: pa.Array, stops: pa.Array) -> list[pa.Array]:
        pre_tokens = [
            _pre_tokenize(
                pattern, chunks[row_slice], starts[row_slice], stops[row_slice]
            )
            for row_slice in slice_by_bytes(chunks, 1 << 16)
        ]
        data, offsets = cache.get().encode(pa.concat_arrays(pre_tokens))
        return [to_list_array(data.view(np.int32), offsets // 4)]

    def with_token_ids(segments: DataFrame, start: Column, stop: Column) -> DataFrame:
        return with_fields(
            segments,
            "ids array<int>",
            encode,
            "text",
            start,
            stop,
            slice_bytes=ENCODED_AT_ONCE,
        )

    segments = _align_chunk_boundaries(
        _split_into_chunks(texts.where(is_long), chunk_chars, overlap),
        pattern,
        chunk_chars,
        overlap,
    )
    encoded_long_docs = (
        with_token_ids(segments, col("start"), col("stop"))
        .groupBy("key", "copies")
        .agg(
            flatten(sort_array(collect_list(struct("chunk_no", "ids")))["ids"]).alias(
                "ids"
            )
        )
        .select("key.doc_id", "ids", explode(sequence(lit(1), "copies")))
    )
    encoded_short_docs = with_token_ids(
        texts.where(~is_long), lit(0), lit(None).cast("int")
    )
    return encoded_short_docs.select("doc_id", "ids").unionByName(
        encoded_long_docs.select("doc_id", "ids")
    )


def decode_tokens(
    spark: SparkSession, ids: Column | str, vocabulary: Vocabulary
) -> Column:
    """Decode token `ids` to their concatenated bytes. Null decodes to no bytes; an out-of-vocabulary id is an error.

    The result is binary, since a token sequence may end in the middle of a character.
    """
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    broadcast_tokens = spark.sparkContext.broadcast(
        pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary())
    )

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        flat_ids, offsets = list_view(id_lists)
        tokens = broadcast_tokens.value.take(flat_ids)
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary")
        data, byte_offsets = byte_view(tokens)
        return to_binary_array(data, byte_offsets[offsets])

    def decode(id_lists: pa.Array) -> pa.Array:
        row_slices = slice_by_weight(
            id_lists.value_lengths().fill_null(0).to_numpy(), DECODED_AT_ONCE
        )
        return concat_and_release(
            [
                pa.array([], pa.binary()),
                *(decode_slice(id_lists[row_slice]) for row_slice in row_slices),
            ]
        )

    return arrow_udf(decode, "binary")(ids)


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks, repartition and deduplicate them, and count identical rows in `copies`."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, text in enumerate(batch["text"].to_pylist()):
                starts = range(0, max(len(text) - overlap, 1), chunk_chars)
                chunks = pa.array(
                    [text[start : start + chunk_chars + overlap] for start in starts],
                    pa.string(),
                )
                chunk_numbers = np.arange(len(starts), dtype=np.int32)
                keys = batch["key"].take([row_index] * len(starts))
                yield pa.record_batch(
                    {"key": keys, "chunk_no": chunk_numbers, "text": chunks}
                )

    keyed = texts.select(
        struct("doc_id", xxhash64("text").alias("version")).alias("key"), "text"
    )
    chunks = keyed.mapInArrow(
        split_batches,
        f"key {keyed.schema['key'].dataType.simpleString()}, chunk_no int, text string",
    )
    return (
        chunks.repartition("key", "chunk_no")
        .groupBy(*chunks.columns)
        .agg(count("*").alias("copies"))
    )


def _align_chunk_boundaries(
    chunks: DataFrame, pattern: str, chunk_chars: int, overlap: int
) -> DataFrame:
    """Add the `start` and `stop` offsets of the segment to encode in each chunk. A null `stop` means the chunk's end."""

    def find_overlap_boundaries(texts: pa.Array) -> tuple[list, list]:
        heads, tails = [], []
        for text in texts.to_pylist():
            bounds = lengths_to_offsets(
                np.fromiter(map(len, regex.findall(pattern, text)), np.int64)
            )
            heads.append(bounds[bounds <= overlap].tolist())
            tails.append(
                (
                    bounds[(bounds >= chunk_chars) & (bounds <= len(text) - LOOKAHEAD)]
                    - chunk_chars
                ).tolist()
            )
        return heads, tails

    chunk_window = Window.partitionBy("key").orderBy("chunk_no")
    shared_boundary = array_min(array_intersect(lag("tail").over(chunk_window), "head"))
    segment_offsets = (
        with_fields(
            chunks, "head array<int>, tail array<int>", find_overlap_boundaries, "text"
        )
        .select(
            "key",
            "chunk_no",
            when(col("chunk_no") == 0, 0).otherwise(shared_boundary).alias("start"),
        )
        .withColumn("stop", lead("start").over(chunk_window) + chunk_chars)
        .withColumn(
            "stitched", every(col("start").isNotNull()).over(Window.partitionBy("key"))
        )
    )
    segments = chunks.join(segment_offsets, ["key", "chunk_no"])
    text_without_overlap = when(col("chunk_no") == 0, col("text")).otherwise(
        substr("text", lit(overlap + 1))
    )
    sorted_chunks = sort_array(
        collect_list(struct("chunk_no", text_without_overlap.alias("text")))
    )
    reassembled_docs = (
        segments.where("NOT stitched")
        .groupBy("key", "copies")
        .agg(
            array_join(sorted_chunks["text"], "").alias("text"),
            lit(0).alias("chunk_no"),
            lit(0).alias("start"),
        )
    )
    return segments.where("stitched").unionByName(
        reassembled_docs, allowMissingColumns=True
    )


def _pre_tokenize(
    pattern: str, chunks: pa.Array, starts: pa.Array, stops: pa.Array
) -> pa.Array:
    """Return the pre-tokens of each chunk from `start` to `stop`. The pattern can still look ahead past `stop`."""
    find_all = regex.compile(pattern).findall
    pre_token_lists = []
    for text, start, stop in zip(
        chunks.to_pylist(), starts.to_pylist(), stops.to_pylist()
    ):
        matches = find_all(text, start, concurrent=False)
        pre_token_lists.append(
            matches
            if stop is None
            else matches[
                : list(accumulate(map(len, matches), initial=start)).index(stop)
            ]
        )
    return to_list_array(
        pa.array(list(chain.from_iterable(pre_token_lists)), pa.string()),
        lengths_to_offsets(list(map(len, pre_token_lists))),
    )
