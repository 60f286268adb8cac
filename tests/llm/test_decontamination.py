import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.brute_force import compute_contamination
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, prose, create_df
from tracesift.llm.decontamination import drop_contaminated, with_contamination
from tracesift.llm.kernels.arrays import byte_view, to_uint64_windows
from tracesift.llm.kernels.wu_manber import PatternSet
from tracesift.llm.queries import benchmark_overlap

BENCHMARK_SCHEMA = "item_id long, text string"


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=50), min_size=1, max_size=8),
    st.randoms(),
)
def test_pattern_search_finds_every_occurrence(patterns, rng):
    text = "".join(rng.choices([*patterns, "a", "bb"], k=rng.randrange(60)))
    data, offsets = byte_view(pa.array(patterns))
    pattern_set = PatternSet(to_uint64_windows(data), offsets[:-1], offsets[1:])
    batches = pattern_set.occurrences(
        to_uint64_windows(np.frombuffer(text.encode(), np.uint8))
    )
    matches = [pair for batch in batches for pair in zip(*batch)]
    positions = range(len(text))
    assert sorted(matches) == [
        (pos, i)
        for pos in positions
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_handles_edge_case_rows_and_ngram_boundaries(spark, part_bytes):
    long_item = prose(1, 30)
    words = long_item.split()
    items = [
        (2, long_item),
        (10, " ".join(words[5:25])),
        *[(3, "two words")] * 2,
        (4, "One"),
        (5, None),
        (6, "?!"),
    ]
    items += [(None, "nul inside"), (7, "école"), (8, "end start")]
    ngram = " ".join(words[:13])
    texts = [
        " ".join(words[:12]),
        ngram,
        "x" + ngram,
        ",\n".join(words).upper(),
        long_item * 3,
    ]
    texts += [
        "the end",
        "start here",
        "one " + prose(2, 19),
        "one " + prose(2, 20),
        f"{prose(3, 200_000)} {long_item}",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        (None, long_item),
        (1, long_item),
        (1, long_item),
    ]
    docs_df = (
        create_documents_df(spark, rows, ["n_hit", "item_ids"])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    result_df = with_contamination(
        docs_df, create_df(spark, items, BENCHMARK_SCHEMA), part_bytes=part_bytes
    )
    assert_rows_equal(result_df.drop("text"), compute_contamination(rows, items))


def test_uncontaminated_rows_are_unchanged(spark):
    rows = [(1, "it holds the answer"), (2, "the answer " + prose(1, 39)), (3, None)]
    clean_df = drop_contaminated(
        create_documents_df(spark, rows, ["n_hit", "doc"]),
        create_df(spark, [(1, "The answer.")], BENCHMARK_SCHEMA),
    )
    assert_rows_equal(clean_df, [(*row, "extra", "extra") for row in rows[1:]])


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a b")], []), ([(1, "a b")], [(1, "...")])]
)
def test_handles_empty_inputs(spark, rows, items):
    result_df = with_contamination(
        create_documents_df(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(result_df.drop("text"), compute_contamination(rows, items))


def test_query_matches_brute_force(spark, sample_dir):
    rows, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, item_ids, is_contaminated in compute_contamination(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_overlap(spark, sample_dir), expected)
