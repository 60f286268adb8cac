"""Tests for trace family grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

from tests import brute_force as brute
from tests.compare import assert_rows_equal
from tests.made_up import create_input_df, make_record
from tracesift.operators.families import find_connected_components, group_into_families
from tracesift.plans import reports
from tracesift.schema import TRACE_FIELDS


def find_component_roots(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def expected_families(records: list[dict]) -> list[tuple]:
    trace_ids, record_counts = {}, Counter()
    for row in sorted(records, key=lambda row: row["record_id"]):
        record_counts[
            trace_ids.setdefault(
                tuple(row.get(name) for name in TRACE_FIELDS), row["record_id"]
            )
        ] += 1
    edges = [
        (trace_ids[a], trace_ids[b])
        for a, b in combinations(trace_ids, 2)
        if a[0] == b[0] and sum(x != y for x, y in zip(a, b)) == 1
    ]
    roots = find_component_roots(record_counts, edges)
    members = {
        root: [trace_id for trace_id in record_counts if roots[trace_id] == root]
        for root in roots.values()
    }
    return [
        (
            trace_id,
            count,
            roots[trace_id],
            len(members[roots[trace_id]]),
            sum(record_counts[member] for member in members[roots[trace_id]]),
        )
        for trace_id, count in record_counts.items()
    ]


def test_families_match_brute_force_on_edge_case_records(spark, awkward_dir):
    records = [
        row
        for row in brute.read_rows(awkward_dir, "log_records")
        if row["stack_trace_01"] is not None
    ]
    assert_rows_equal(
        reports.trace_families(spark, awkward_dir), expected_families(records)
    )


def test_families_merge_transitively_over_long_chains(spark, both_plans):
    rng, records = random.Random(5), []
    record_ids = iter(rng.sample(range(-999, 999), 400))
    for exception in ("x.A", "x.A", "x.B", ""):
        frames = dict.fromkeys(TRACE_FIELDS[1:], f"start {rng.random()}")
        for step in range(60):
            frames = {
                **frames,
                rng.choice(TRACE_FIELDS[1:]): rng.choice([None, "", f"at step {step}"]),
            }
            records.append(
                make_record(next(record_ids), 0, stack_trace_01=exception, **frames)
            )
    assert_rows_equal(
        group_into_families(create_input_df(spark, "log_records", records)),
        expected_families(records),
    )


def test_connected_components_of_star_and_random_edges(spark, large_data_plans):
    rng = random.Random(6)
    edges = [(1000, node) for node in range(900, 1000)]
    edges += [sorted(rng.sample(range(905), 2), reverse=True) for _ in range(450)]
    roots = find_component_roots(range(1001), edges)
    actual = find_connected_components(
        spark.createDataFrame(edges, "high bigint, low bigint")
    )
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )
