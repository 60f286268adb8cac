"""Greedy beam search over a neighbour graph. All queries advance together, with one join to the graph per step."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    first,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tracesift.functions.evaluation import evaluate_once
from tracesift.llm.kernels.arrays import list_view
from tracesift.llm.neighbour_graph import NeighbourGraph, select_valid_vectors
from tracesift.llm.tasks import map_batches, eager_shuffle_cleanup
from tracesift.operators.lookups import Lookup
from tracesift.operators.ranking import top_n_per_group
from tracesift.session import materialize, materialize_with_metric

# The initial beam width is BEAM_WIDTH up to BEAM_NODES nodes, and then scales with the square root of the node count.
BEAM_WIDTH, BEAM_NODES = 160, 50_000

# Recall threshold and the number of queries sampled to measure it. Set well above 0.9 to allow for sampling error.
SAMPLE_RECALL, SAMPLE_QUERIES = 0.93, 200

# Number of nodes expanded in the first step. It doubles with each later step.
INITIAL_STRIDE = 16

DISTANCE_EXPR = "sqrt(aggregate(zip_with(target, vector, (x, y) -> x - y), 0D, (total, gap) -> total + gap * gap))"
BEAM_TYPE = (
    "array<struct<distance: double, node: long, ids: array<long>, links: array<long>>>"
)


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int, *, beam_width: int | None = None
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    `queries` has `vec_id` and `embedding`. The result has `query_id`, `rank` (1-based), `vec_id` and the exact
    Euclidean `distance`. Rows with the query's own id are excluded, and ties are broken by the smaller id. A query
    returns no rows if `select_valid_vectors` rejects it, its dimension differs from the graph's, or the graph is empty.

    Each search starts from random nodes, plus the query vector's own node if there is one. It keeps the `beam_width`
    nearest visited nodes and expands them, nearest first, until none remain. A wider beam gives higher recall. By
    default, the width scales with the graph size and doubles until a sample of the queries reaches `SAMPLE_RECALL`.
    """
    if not 0 < k <= graph.max_k or beam_width is not None and k >= beam_width:
        raise ValueError(
            "k must be positive, below beam_width, and at most the graph's max_k"
        )
    valid_queries = select_valid_vectors(queries).where(
        F.size("vector") == graph.dimensions
    )
    valid_queries = materialize(
        valid_queries.selectExpr("vec_id AS query_id", "vector AS target")
    )
    targets = valid_queries.select("target").distinct()
    beams = (
        _search_with_adaptive_beam(graph, targets, k)
        if beam_width is None
        else _run_beam_search(graph, targets, beam_width)
    )

    hits = "flatten(transform(beam, one -> transform(one.ids, id -> struct(one.distance AS distance, id AS vec_id))))"
    nearest = Lookup(
        beams.selectExpr("target", f"slice(sort_array({hits}), 1, {k + 1}) AS found"),
        ["target"],
    )
    neighbours = f"slice(filter(found, other -> other.vec_id != query_id), 1, {k})"
    ranked = nearest.join(valid_queries).selectExpr(
        "query_id", f"posexplode({neighbours}) AS (place, other)"
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "other.vec_id", "other.distance"
    )


def _search_with_adaptive_beam(
    graph: NeighbourGraph, targets: DataFrame, k: int
) -> DataFrame:
    """Double the beam width until sampled recall is high enough, and return the final beams.

    A width of half the node count uses every node as an entry point, so the search is then exact.
    """
    width = max(int(BEAM_WIDTH * max(graph.size / BEAM_NODES, 1) ** 0.5), k + 1)
    beams = _run_beam_search(graph, targets, width)
    radii = None
    while 2 * width < graph.size:
        radii = _compute_exact_radii(graph, targets, k) if radii is None else radii
        hit_count = "size(filter(beam, seen -> seen.distance > 0 AND seen.distance <= radius * (1 + 1e-12)))"
        recall = (
            beams.join(broadcast(radii), "target")
            .selectExpr(f"avg(least({hit_count} / due, 1))")
            .first()[0]
        )
        if recall is None or recall >= SAMPLE_RECALL:
            break
        width *= 2
        beams = _run_beam_search(graph, targets, width)
    return beams


def _compute_exact_radii(
    graph: NeighbourGraph, targets: DataFrame, k: int
) -> DataFrame:
    """Compute the `radius` containing each sampled `target`'s `due` nearest other vectors, in one brute-force scan."""
    sample = (
        targets.withColumn("draw", xxhash64("target"))
        .orderBy("draw")
        .limit(SAMPLE_QUERIES)
    )
    sampled_targets = [
        (row["draw"], np.array(row["target"])) for row in sample.collect()
    ]

    def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = {target_hash: np.zeros(0) for target_hash, _ in sampled_targets}
        for batch in batches:
            components = list_view(batch["vector"])[0]
            for target_hash, target in sampled_targets:
                diffs = components.reshape(-1, len(target)) - target
                distances = np.sqrt(np.einsum("nd,nd->n", diffs, diffs))
                top_k[target_hash] = np.sort(
                    np.append(top_k[target_hash], distances[distances > 0])
                )[:k]
        if top_k:
            yield pa.record_batch(
                [list(top_k), list(top_k.values())], ["draw", "distances"]
            )

    nearest = map_batches(
        graph.nodes.select("vector"), find_nearest, "draw long, distances array<double>"
    )
    nearest = top_n_per_group(
        nearest.selectExpr("draw", "explode(distances) AS distance"),
        ["draw"],
        ["distance"],
        k,
    )
    radii = nearest.groupBy("draw").agg(
        F.max("distance").alias("radius"), count("*").alias("due")
    )
    return materialize(radii.join(broadcast(sample), "draw"))


def _run_beam_search(
    graph: NeighbourGraph, targets: DataFrame, beam_width: int
) -> DataFrame:
    """Run the search to convergence and return each `target` with its final `beam`."""
    size = max(graph.size, 1)
    start = f"pmod(xxhash64(target), {size})"
    entry_points = f"transform(sequence({start} + 1, {start} + {min(2 * beam_width, size)}), entry -> entry % {size})"
    beams = targets.join(
        graph.nodes.selectExpr("vector AS target", "node"), "target", "left"
    ).selectExpr(
        "monotonically_increasing_id() AS walk",
        "target",
        f"CAST(array() AS {BEAM_TYPE}) AS beam",
        f"array_union({entry_points}, array_compact(array(node))) AS wanted",
    )
    stride = INITIAL_STRIDE
    while True:
        with eager_shuffle_cleanup(targets.sparkSession):
            beams, frontier_size = materialize_with_metric(
                beams, F.sum(F.size("wanted"))
            )
        if not frontier_size:
            return beams
        beams = _expand_beams(beams, graph.nodes, beam_width, stride)
        stride = min(2 * stride, beam_width)


def _expand_beams(
    beams: DataFrame, nodes: DataFrame, beam_width: int, stride: int
) -> DataFrame:
    """Visit each search's frontier (`wanted`) and select the next one. A node's `links` become null once expanded."""
    max_distance = (
        f"coalesce(get(beam, {beam_width - 1}).distance, double('inf')) AS worst"
    )
    visited = (
        beams.selectExpr("walk", "target", max_distance, "explode(wanted) AS node")
        .join(nodes.hint("shuffle_hash"), "node")
        .withColumn("distance", evaluate_once(expr(DISTANCE_EXPR)))
        .where("distance <= worst")
        .selectExpr("walk", "array(struct(distance, node, ids, links)) AS beam")
    )
    to_expand = f"slice(filter(beam, seen -> seen.links IS NOT NULL), 1, {stride})"
    cutoff = try_element_at("followed", lit(-1))

    def clear_expanded_links(entry: Column) -> Column:
        is_past_cutoff = struct(entry["distance"], entry["node"]) > struct(
            cutoff["distance"], cutoff["node"]
        )
        return entry.withField("links", when(is_past_cutoff, entry["links"]))

    return (
        beams.drop("wanted")
        .unionByName(visited, allowMissingColumns=True)
        .repartition("walk")
        .groupBy("walk")
        .agg(
            first("target", ignorenulls=True).alias("target"),
            F.slice(sort_array(flatten(collect_list("beam"))), 1, beam_width).alias(
                "beam"
            ),
        )
        .withColumn("followed", evaluate_once(expr(to_expand)))
        .select(
            "walk",
            "target",
            transform("beam", clear_expanded_links).alias("beam"),
            expr("array_except(flatten(followed.links), beam.node) AS wanted"),
        )
    )
