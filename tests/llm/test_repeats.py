import random
import re
from hashlib import sha256
from itertools import compress

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.brute_force import compute_removal_masks
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, prose
from tracesift.llm.kernels.arrays import byte_view, concat_ranges
from tracesift.llm.kernels.periodic import PeriodicBlocks
from tracesift.llm.kernels.prefix_free import PrefixFreeParser
from tracesift.llm.queries import repeated_passages
from tracesift.llm.repeats import PartitionSizing, drop_repeats, with_repeats_removed


def expected_cuts(rows: list[tuple], match_bytes: int = 50) -> list[tuple]:
    results = []
    for (doc_id, text), mask in zip(rows, compute_removal_masks(rows, match_bytes)):
        spans = [
            {"start": run.start(), "length": len(run[0])}
            for run in re.finditer(b"\x01+", bytes(mask))
        ]
        retained = bytes(
            compress((text or "").encode(), (not is_removed for is_removed in mask))
        )
        results.append((doc_id, len(mask), spans, retained))
    return results


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=60), min_size=1, max_size=5),
    st.integers(1, 6),
    st.integers(2, 9),
)
def test_prefix_free_parse_covers_and_groups_all_suffixes(
    texts, trigger_bytes, modulus
):
    parser = PrefixFreeParser(7, trigger_bytes, modulus)
    data, offsets = byte_view(pa.array(texts))
    _, triggers, starts, count = parser.phrases(data, offsets)
    positions = concat_ranges(starts, count)
    assert positions.tolist() == [
        pos
        for start, stop in zip(offsets, offsets[1:])
        for pos in range(start, stop - 6)
    ]

    first_offsets = parser.reach - (triggers - starts)
    order, bounds = parser.suffix_order(
        parser.contexts(data, starts, first_offsets, count), first_offsets, count
    )
    substrings = [data[pos : pos + 7].tobytes() for pos in positions[order]]
    runs = [set(substrings[start:stop]) for start, stop in zip(bounds, bounds[1:])]
    assert all(len(run) == 1 for run in runs) and len(runs) == len(set(substrings))


def test_suffix_order_is_lexicographic_when_every_match_has_a_trigger():
    parser = PrefixFreeParser(50, 4, 2)
    data, offsets = byte_view(
        pa.array([prose(seed % 3, 40) + prose(seed, 5) for seed in range(9)])
    )
    _, triggers, starts, count = parser.phrases(data, offsets)
    first_offsets = parser.reach - (triggers - starts)
    order, _ = parser.suffix_order(
        parser.contexts(data, starts, first_offsets, count), first_offsets, count
    )
    substrings = [
        data[pos : pos + 50].tobytes() for pos in concat_ranges(starts, count)[order]
    ]
    assert substrings == sorted(substrings)


@pytest.mark.parametrize("crowded_phrases", [10_000, 3])
def test_handles_edge_case_rows_and_shared_passages(spark, crowded_phrases):
    passage = prose(1, 40, "abcdefgh")
    long_text = prose(2, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[130_000:132_000],
        passage * 2,
        "#" + passage[:49],
        "$" + passage[:50],
    ]
    texts += [
        f"{prose(seed, 12)} {passage[seed:]} {prose(-seed, 12)}"
        for seed in range(10, 40)
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (-5, prose(3, 30)),
        (-5, prose(3, 25)),
        *[(900, passage + "!")] * 3,
    ]
    docs_df = create_documents_df(spark, rows, ["kept", "removed"])
    assert_rows_equal(
        with_repeats_removed(
            docs_df, sizing=PartitionSizing(crowded_phrases=crowded_phrases)
        ),
        expected_cuts(rows),
    )


@pytest.mark.parametrize(
    "parsing, sizing",
    [
        (PrefixFreeParser(12, 5, 4), PartitionSizing(900)),
        (PrefixFreeParser(14, 3, 50), PartitionSizing(900, 200, 3)),
    ],
)
def test_highly_repetitive_text(spark, parsing, sizing):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("ab\x00", [9, 9, 1], k=rng.randrange(90)))
        for _ in range(250)
    ]
    rows = [(rng.randrange(-50, 150), text) for text in texts]
    result_df = with_repeats_removed(create_documents_df(spark, rows), parsing, sizing)
    assert_rows_equal(result_df, expected_cuts(rows, parsing.match_bytes))


@pytest.mark.parametrize("parsing", [PrefixFreeParser(), PrefixFreeParser(12, 5, 4)])
def test_text_with_short_period(spark, parsing):
    rng = random.Random(5)
    units = [
        " ",
        "=-",
        "é.",
        "word ",
        "0123456789abcdef",
        "seventeen letters",
        *(prose(seed, 2) for seed in range(30)),
    ]

    def generate_periodic_run() -> str:
        # The shortest runs cover only some rotations of their unit, so only those are removed from longer runs.
        length = rng.choice(
            [parsing.match_bytes + rng.randrange(3), rng.randrange(2000)]
        )
        return (rng.choice(units) * 2020)[rng.randrange(16) :][:length]

    rows = [
        (
            rng.randrange(90),
            "".join(generate_periodic_run() for _ in range(rng.randrange(4))),
        )
        for _ in range(120)
    ]
    rows += [rows[-1], (None, " " * 900), (7, None)]
    assert_rows_equal(
        with_repeats_removed(create_documents_df(spark, rows), parsing),
        expected_cuts(rows, parsing.match_bytes),
    )


def test_padding_has_fewer_phrases_per_byte_than_prose():
    def phrases_per_byte(text: str) -> float:
        data, offsets = byte_view(pa.array([text]))
        return len(
            PrefixFreeParser().phrases(*PeriodicBlocks(data, offsets, 50).pieces()[:2])[
                0
            ]
        ) / len(data)

    assert max(
        phrases_per_byte(unit * 100_000) for unit in (" ", "=-", "word ")
    ) < phrases_per_byte(prose(1, 9000))


def test_removes_whole_characters_and_drops_emptied_rows(spark):
    passage = prose(1, 20, "abcdefgh")
    rows = [
        (1, f"é{passage}é"),
        (2, f"left ©{passage}è right"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_repeats(
        create_documents_df(spark, rows, ["kept", "tag", "carried"])
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (*row, *["extra"] * 3)
            for row in [rows[0], (2, "left  right"), (4, None), (5, "")]
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")], [(1, prose(1, 99)), (2, prose(2, 99))]]
)
def test_rows_without_repeats_are_unchanged(spark, rows):
    assert_rows_equal(drop_repeats(create_documents_df(spark, rows)), rows)


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    removals = expected_cuts([(doc["doc_id"], doc["text"]) for doc in docs])
    assert_rows_equal(
        repeated_passages(spark, str(data_root / "sf0.001")),
        [
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                sha256(retained).hexdigest(),
            )
            for doc_id, size, spans, retained in removals
        ],
    )
