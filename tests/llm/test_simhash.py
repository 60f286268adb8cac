import random

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, collect_as_dicts
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, prose, create_df
from tracesift.llm.components import component_roots
from tracesift.llm.queries import simhash_components
from tracesift.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    build_spanning_edges,
)
from tracesift.session import overridden


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [
        (doc_id, brute_force.compute_simhash(text)) for doc_id, text in rows
    ]
    results = []
    for group in brute_force.find_connected_components(
        bits for _, bits in fingerprints
    ):
        members = [row for row in fingerprints if row[1] in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        results += [(*member, component_id) for member in members]
    return results


def test_groups_edge_cases_duplicates_and_near_duplicates(spark, both_plans):
    base = prose(1, 1500)
    near_duplicates = [
        base.replace(word, "changed", 1) for word in base.split()[:600:40]
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, base, base.upper(), *near_duplicates, prose(2, 34_000)]
        ),
        (None, base),
        (None, "alone here"),
    ]
    rows += [(70, "repeated row")] * 3 + [(70, prose(3, 30))]
    groups = near_duplicate_groups(
        create_documents_df(
            spark, rows, ["fingerprint", "member", "component_id", "root"]
        )
    )
    expected = expected_groups(rows)
    assert (
        len(
            {
                bits
                for _, bits, component_id in expected
                if component_id == len(EDGE_CASE_TEXTS)
            }
        )
        > 3
    )
    assert_rows_equal(
        groups,
        [
            (doc_id, to_signed_int64(bits), component_id)
            for doc_id, bits, component_id in expected
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = prose(1, 900), prose(2, 40)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (3, other_text),
        (8, None),
        (9, ""),
    ]
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, rows, ["member", "doc", "copies"])
    )
    assert_rows_equal(
        deduplicated,
        [
            (*row, "extra", "extra", "extra")
            for row in [(3, text + " more"), (3, other_text), (8, None)]
        ],
    )


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(3, 4096), (3, 25), (0, 4096), (4, 4096)]
)
def test_spanning_edges_preserve_connectivity_in_skewed_buckets(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for bit_positions in (range(64), range(32), range(32, 64)):
        base_hash = rng.getrandbits(64)
        fingerprints |= {
            to_signed_int64(
                base_hash
                ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 5)))
            )
            for _ in range(45)
        }
    edges = build_spanning_edges(
        create_df(spark, zip(fingerprints), "fingerprint long"),
        max_distance,
        bucket_size,
    )
    groups = brute_force.find_connected_components(fingerprints, max_distance)
    assert_rows_equal(
        component_roots(edges),
        [(node, min(group)) for group in groups for node in group - {min(group)}],
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *((max(pair), min(pair)) for pair in zip(chain, chain[1:])),
        *((900, low) for low in range(500, 560)),
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        roots = collect_as_dicts(
            component_roots(create_df(spark, edges, "high long, low long"))
        )
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(501, 560), 900], 500),
    }
    assert sorted((row["node"], row["root"]) for row in roots) == sorted(
        expected.items()
    )


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    expected = expected_groups([(doc["doc_id"], doc["text"]) for doc in docs])
    actual = simhash_components(spark, str(data_root / "sf0.001"))
    assert_rows_equal(
        actual,
        [
            (doc_id, f"{bits:016x}", component_id)
            for doc_id, bits, component_id in expected
        ],
    )
