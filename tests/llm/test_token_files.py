import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_as_dicts
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, prose
from tracesift.llm.kernels.huffman import CanonicalCode, compute_code_lengths
from tracesift.llm.queries import huffman_token_stream
from tracesift.llm.token_files import read_token_files, write_token_files


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and sum(0.5**lengths) <= 1
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_codes_are_canonical():
    code = CanonicalCode(np.array([9, 4, 7, 2]), np.array([3, 1, 2, 3]))
    payload, checkpoints = code.encode(np.array([4, 7, 2, 9]), 2)
    assert payload == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(0, 29), min_size=1, max_size=400),
    st.integers(1, 40),
    st.integers(5, 16),
)
def test_blocks_decode_independently(symbols, block_size, max_bits):
    code = CanonicalCode(
        np.arange(30), compute_code_lengths(2 ** np.arange(30), max_bits)
    )
    payload, checkpoints = code.encode(np.array(symbols), block_size)
    reversed_blocks = code.decode(
        np.frombuffer(payload, np.uint8), checkpoints[::-1], block_size
    )
    assert reversed_blocks[::-1].ravel()[: len(symbols)].tolist() == symbols


@pytest.mark.parametrize(
    "name, end_id", [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, tokenizer_dir, large_data_plans, name, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        "Word, WORD?! İl. <|ENDOFTEXT|> a.b. ×. 1.",
        prose(1, 9000),
        *map(prose, range(60), range(60)),
    ]
    rows = [
        *((50 - i, text) for i, text in enumerate(texts)),
        (None, "no id"),
        *[(7, "repeated")] * 2,
    ]
    docs = create_documents_df(spark, rows, ["ids", "start", "version"])
    write_token_files(
        docs,
        str(tmp_path),
        tokenizer_dir / name,
        end_id,
        max_code_bits=13,
        block_ids=16,
        frame_ids=100,
    )
    actual = sorted(
        collect_as_dicts(read_token_files(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )
    actual = [
        {**row, "ids": np.frombuffer(row["ids"], "<u4").tolist()} for row in actual
    ]

    assert [row["doc_id"] for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row["start"] for row in actual] == list(
        accumulate((len(row["ids"]) for row in actual[:-1]), initial=0)
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    assert sorted(((row["doc_id"], row["ids"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert max(pq.read_table(tmp_path / "code")["length"].to_pylist()) == 13


def test_empty_input(spark, tmp_path, tokenizer_dir):
    write_token_files(
        create_documents_df(spark, []),
        str(tmp_path),
        tokenizer_dir / "word_bpe_49k.json",
        1,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_tokenizer(spark, data_root, tokenizer_dir):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").sort_by("doc_id")
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in docs["text"].to_pylist()
    ]
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in token_ids]
    expected = zip(
        docs["doc_id"].to_pylist(),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_rows_equal(huffman_token_stream(spark, str(data_root / "sf0.001")), expected)
