import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, prose, create_df
from tracesift.llm.bpe import decode_tokens, encode_texts
from tracesift.llm.kernels.byte_pairs import BytePairEncoder
from tracesift.llm.kernels.word_cache import WordCache
from tracesift.llm.queries import byte_pair_round_trip, load_bpe_vocabulary


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return load_bpe_vocabulary(tokenizer_dir)


def build_tiktoken_encoding(vocabulary, pattern=None) -> tiktoken.Encoding:
    pattern = pattern or vocabulary.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


def test_merges_match_tiktoken(vocabulary):
    encoder = BytePairEncoder(vocabulary.ranks)
    reference_encoder = build_tiktoken_encoding(vocabulary, r"(?s).+")

    @settings(max_examples=60, deadline=None)
    @given(
        st.lists(
            st.text("aaeé tnh!語", max_size=90) | st.text(max_size=12), max_size=20
        )
    )
    def assert_matches_reference(words):
        encoded = encoder.encode(pa.array(words, pa.string())).to_pylist()
        expected = list(map(reference_encoder.encode_ordinary, words))
        assert [np.frombuffer(ids, np.int32).tolist() for ids in encoded] == expected

    assert_matches_reference()


@pytest.mark.parametrize("letters", ["a", " ", "=-", "aeinrst", "日本語のテキスト"])
def test_very_long_words_match_tiktoken(vocabulary, letters):
    word = "".join(random.Random(2).choices(letters, k=9001))
    encoded = BytePairEncoder(vocabulary.ranks).encode(pa.array([word]))[0].as_py()
    assert np.frombuffer(encoded, np.int32).tolist() == build_tiktoken_encoding(
        vocabulary
    ).encode_ordinary(word)


def test_cache_stays_correct_after_eviction():
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        return words.cast(pa.binary())

    cache = WordCache(encode_as_bytes, capacity_bytes=2000)
    for seed in range(8):
        words = ["common", *prose(seed, 60).split()]
        data, offsets = cache.encode(pa.array([words, [], words[:2]]))
        assert (
            data.tobytes().decode() == "".join(words + words[:2])
            and offsets[1] == offsets[2]
        )
    assert cache_misses.count("common") == 1


@pytest.mark.parametrize("chunk_chars, overlap", [(32_768, 256), (40, 24), (9, 7)])
def test_chunked_encoding_matches_whole_text_encoding(
    spark, vocabulary, chunk_chars, overlap
):
    rng = random.Random(1)
    fragments = [
        "'",
        "s",
        "ll",
        "'re",
        " ",
        "  ",
        "\n",
        "a",
        "Zé",
        "1",
        "!",
        "語",
        "\t",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(10, 120))) for _ in range(150)
    ]
    long_text = prose(1, 12_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *fuzzed_texts, long_text]),
        (None, long_text[:900]),
        (3, long_text[:500]),
        *[(-1, long_text[:700])] * 3,
    ]
    docs_df = create_documents_df(spark, rows, ["ids", "key", "start", "copies"])
    encoded_df = encode_texts(
        docs_df, vocabulary, chunk_chars=chunk_chars, overlap=overlap
    )
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    assert_rows_equal(
        encoded_df.withColumn("bytes", decode_tokens(spark, "ids", vocabulary)),
        [(doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows],
    )


def test_decoding_returns_raw_bytes_and_rejects_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids_df = create_df(spark, [([lead_byte_id],), ([],), (None,)], "ids array<int>")
    assert_rows_equal(
        ids_df.select(decode_tokens(spark, "ids", vocabulary)),
        [(b"\xc3",), (b"",), (b"",)],
    )
    with pytest.raises(Exception, match="out of bounds"):
        create_df(spark, [([10**6],)], "ids array<int>").select(
            decode_tokens(spark, "ids", vocabulary)
        ).collect()


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_texts(create_documents_df(spark, []), vocabulary).collect() == []


def test_query_matches_tiktoken(spark, vocabulary, sample_dir):
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = np.array(encode(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows_equal(byte_pair_round_trip(spark, sample_dir), expected)
