"""Compact storage for a tokenized corpus, Huffman-coded using corpus-wide token frequencies.

The output directory holds three Parquet tables, so Spark can write it to any file system and retry failed tasks safely:

- `code`: each `token_id` in the corpus and the `length` of its canonical Huffman code.
- `frames`: groups of whole documents in ascending id order, keyed by `frame`. Each has its `doc_ids`, their `lengths`
  in tokens, the encoded `payload`, and `checkpoints`: the bit offset of each block of `block_ids` tokens.
- `index`: each `frame`'s global token offset (`start`) and token count (`n_tokens`). This table is written last.
"""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tracesift.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    byte_view,
    list_view,
    lengths_to_offsets,
    slice_by_bytes,
)
from tracesift.llm.kernels.huffman import CanonicalCode, compute_code_lengths
from tracesift.llm.kernels.word_cache import WordCache
from tracesift.llm.tasks import (
    BATCH_BYTES,
    SLICE_BYTES,
    WorkerCache,
    limit_arrow_batch_size,
    measured,
    with_fields,
)
from tracesift.operators.ranking import running_totals
from tracesift.session import new_scratch_path

MAX_CODE_BITS = 20
BLOCK_IDS = 256
FRAME_IDS = 1 << 15

# Matches Latin letters with optional trailing punctuation, which most tokenizers split into two pieces.
PUNCTUATION = ".,;:!?"
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ɏ]+[{PUNCTUATION}]*$"

# Pre-tokenization is only enabled if it leaves the ids of this text, followed by the added tokens, unchanged.
PROBE_TEXT = " It's a\tB.\n\nc  12 3\r\n's \u0301e\x0b!\x0c? ΑΣ The END, Été?! wait... Straße; b: "


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    eos_token_id: int,
    *,
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = BLOCK_IDS,
    frame_ids: int = FRAME_IDS,
) -> None:
    """Tokenize each `text` without truncation, append `eos_token_id`, and write to a new directory in `doc_id` order.

    `tokenizer_file` is a `tokenizers` JSON file. Null or empty texts produce only the EOS token, and invalid UTF-8 is
    replaced with U+FFFD. Every row is written: null ids sort first, and duplicate ids are ordered deterministically by
    content. Other columns are ignored. Empty input produces a directory with no frames.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = np.min_scalar_type(
        max(eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    encoder = WorkerCache(spark, _Encoder, tokenizer_json, eos_token_id, id_type)
    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    encoded = with_fields(
        texts,
        "ids binary",
        lambda chunk: [encoder.get().encode(chunk)],
        "text",
        slice_bytes=BATCH_BYTES,
    )
    staging_path = new_scratch_path(spark, "token-ids")
    encoded.select("doc_id", xxhash64("ids").alias("version"), "ids").write.parquet(
        staging_path, compression="zstd"
    )
    staged = spark.read.parquet(staging_path)

    # Safe to collect: the aggregate has at most one row per vocabulary entry.
    counts = staged.select("ids").mapInArrow(
        lambda batches: _count(batches, id_type), "token_id int, count long"
    )
    counts = (
        counts.groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("token_id")
    )
    lengths = compute_code_lengths(counts["count"].to_numpy(), max_code_bits).astype(
        np.int32
    )
    spark.createDataFrame(
        pa.table({"token_id": counts["token_id"], "length": lengths})
    ).write.parquet(f"{path}/code")
    codebook = _read_codebook(spark, path)

    frames = (
        staged.repartitionByRange("doc_id", "version")
        .sortWithinPartitions("doc_id", "version")
        .mapInArrow(
            lambda batches: _pack_frames(
                batches, codebook.get(), id_type, block_ids, frame_ids
            ),
            "doc_ids array<long>, lengths array<long>, checkpoints array<long>, payload binary",
        )
    )
    numbered = frames.select(
        monotonically_increasing_id().alias("frame"),
        lit(block_ids).alias("block_ids"),
        "*",
    )
    numbered.write.option("parquet.block.size", BATCH_BYTES).parquet(f"{path}/frames")

    frame_sizes = spark.read.parquet(f"{path}/frames").selectExpr(
        "0 AS corpus",
        "frame",
        "aggregate(lengths, 0L, (total, length) -> total + length) AS n_tokens",
    )
    index = running_totals(frame_sizes, ["corpus"], ["frame"], ["n_tokens"])
    index.selectExpr(
        "frame", "n_tokens_so_far - n_tokens AS start", "n_tokens"
    ).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`) and `ids` (packed little-endian int32)."""
    limit_arrow_batch_size(spark)
    codebook = _read_codebook(spark, path)
    frames = spark.read.parquet(f"{path}/frames").join(
        measured(spark.read.parquet(f"{path}/index")), "frame"
    )
    return frames.mapInArrow(
        lambda batches: _unpack_frames(batches, codebook.get()),
        "doc_id long, start long, ids binary",
    )


def _read_codebook(spark: SparkSession, path: str) -> WorkerCache:
    code_table = spark.read.parquet(f"{path}/code").toArrow()
    return WorkerCache(
        spark,
        CanonicalCode,
        code_table["token_id"].to_numpy(),
        code_table["length"].to_numpy(),
    )


def _as_singleton_lists(words: pa.Array) -> pa.Array:
    return to_list_array(words, np.arange(len(words) + 1))


def _lowercase_and_split_punctuation(words: pa.Array) -> pa.Array:
    """Split words matching `PLAIN_WORD_PATTERN` into ASCII-lowercased letters and trailing punctuation.

    Other words are left unchanged and paired with an empty string.
    """
    is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
    data, offsets = byte_view(pc.if_else(is_plain, pc.ascii_lower(words), words))
    split_offsets = (
        offsets[:-1]
        + pc.binary_length(
            pc.if_else(is_plain, pc.ascii_rtrim(words, PUNCTUATION), words)
        ).to_numpy()
    )
    pieces = to_binary_array(
        data, np.append(0, np.column_stack([split_offsets, offsets[1:]]))
    ).view(pa.string())
    return to_list_array(pieces, 2 * np.arange(len(words) + 1))


class _Encoder:
    """Encodes texts as packed token ids, caching the ids of each word piece if the tokenizer allows it."""

    def __init__(self, tokenizer_json: str, eos_token_id: int, id_type: np.dtype):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_token_id
        self._id_type = id_type
        self._cache = WordCache(self._encode_each)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                PROBE_TEXT
                + "".join(f"{token}. {token.upper()} " for token in added_tokens)
            ]
        )
        expected_ids = self._encode_each(probe)
        valid_splitters = (
            splitter
            for splitter in (_lowercase_and_split_punctuation, _as_singleton_lists)
            if self._in_pieces(probe, splitter) == expected_ids
        )
        self._cut = next(valid_splitters, None)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = byte_view(
            self._in_pieces(texts, self._cut) if self._cut else self._encode_each(texts)
        )
        offsets = offsets // self._id_type.itemsize
        ids_with_eos = np.insert(data.view(self._id_type), offsets[1:], self._end_id)
        return to_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))

    def _in_pieces(
        self, texts: pa.Array, splitter: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        data, offsets = byte_view(
            to_binary_array(*self._cache.encode(splitter(words.dictionary))).take(
                words.indices
            )
        )
        return to_binary_array(data, offsets[word_lists.offsets.to_numpy()])

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_by_bytes(texts, 1 << 14):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            chunks.append(
                to_binary_array(
                    np.fromiter(chain.from_iterable(ids), self._id_type),
                    lengths_to_offsets([*map(len, ids)]),
                )
            )
        return pa.concat_arrays(chunks)


def _count(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.bincount(byte_view(batch["ids"])[0].view(id_type))
        token_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            [token_ids.astype(np.int32), counts[token_ids]], ["token_id", "count"]
        )


def _pack_frames(
    batches: Iterator[pa.RecordBatch],
    codebook: CanonicalCode,
    id_type: np.dtype,
    block_ids: int,
    frame_ids: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = byte_view(batch["ids"])
        ids, offsets = data.view(id_type), offsets // id_type.itemsize
        frames = list(slice_by_bytes(batch["ids"], frame_ids * id_type.itemsize))
        payloads, checkpoints = zip(
            *(
                codebook.encode(
                    ids[offsets[frame.start] : offsets[frame.stop]], block_ids
                )
                for frame in frames
            )
        )
        frame_offsets = np.array([0, *(frame.stop for frame in frames)])
        columns = {
            "doc_ids": to_list_array(batch["doc_id"], frame_offsets),
            "lengths": to_list_array(np.diff(offsets), frame_offsets),
            "checkpoints": to_list_array(
                np.concatenate(checkpoints),
                lengths_to_offsets([*map(len, checkpoints)]),
            ),
            "payload": pa.array(payloads, pa.binary()),
        }
        yield pa.record_batch(columns)


def _unpack_frames(
    batches: Iterator[pa.RecordBatch], codebook: CanonicalCode
) -> Iterator[pa.RecordBatch]:
    for frames in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"], SLICE_BYTES)
    ):
        payload, payload_offsets = byte_view(frames["payload"])
        checkpoints, block_offsets = list_view(frames["checkpoints"])
        checkpoints = checkpoints + np.repeat(
            8 * payload_offsets[:-1], np.diff(block_offsets)
        )
        block_ids = frames["block_ids"][0].as_py()
        frame_sizes = frames["n_tokens"].to_numpy()
        padded_ids = codebook.decode(payload, checkpoints, block_ids).ravel()
        extents = zip(block_offsets * block_ids, frame_sizes)
        ids = np.concatenate(
            [padded_ids[start : start + size] for start, size in extents], dtype="<i4"
        )

        lengths, doc_offsets = list_view(frames["lengths"])
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1] + np.repeat(
            frames["start"].to_numpy() - offsets[doc_offsets[:-1]], np.diff(doc_offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": frames["doc_ids"].flatten(),
                "start": starts,
                "ids": to_binary_array(ids, offsets),
            }
        )
