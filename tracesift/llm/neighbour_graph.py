"""Build an approximate k-nearest-neighbour graph with NN-descent, which uses neighbours of neighbours as candidates.

See Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures" (2011).
Each iteration joins every node's neighbourhood to its members' vectors, computes pairwise distances, and merges the
resulting candidates into the members' neighbour lists. Neighbourhood size is capped, so high-degree nodes cause no
skew. During construction, vectors are quantized to int16 with a per-vector scale; searches use the exact vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    flatten,
    greatest,
    lit,
    sort_array,
)
from pyspark.sql.types import StructType

from tracesift.functions.evaluation import evaluate_once
from tracesift.llm.kernels.arrays import (
    to_list_array,
    list_view,
    offsets_to_parent_indices,
    find_run_offsets,
)
from tracesift.llm.tasks import (
    map_batches,
    materialize_and_release,
    eager_shuffle_cleanup,
)
from tracesift.operators.ranking import running_totals, top_n_per_group
from tracesift.session import materialize_with_metric

DEGREE = 32
MAX_K = 10
CONVERGENCE_THRESHOLD = 0.001

# Almost any candidate beats a random edge, so cap candidates until an iteration updates at most this fraction of edges.
ROUGH_SHARE, ROUGH_OFFERS = 0.5, 6

BLOCK_BYTES = 64 << 20
NEIGHBOURHOOD_BATCH_SIZE = 64
MAX_QUANTIZATION_LEVEL = np.iinfo(np.int16).max

PASSTHROUGH_COLUMNS = ("node", "scale", "levels")


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph. `nodes` has one row per distinct `vector`, with its zero-based `node` id, `ids` and `links`."""

    nodes: DataFrame
    size: int
    dimensions: int
    max_k: int


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Cast `embedding` to a `vector` of doubles and deduplicate by `vec_id`, keeping the smallest vector.

    Drops null ids and vectors that are null, all zero, or contain a null or non-finite component.
    """
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .where(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def build_graph(
    df: DataFrame,
    *,
    degree: int = DEGREE,
    max_k: int = MAX_K,
    convergence_threshold: float = CONVERGENCE_THRESHOLD,
    seed: int = 0,
) -> NeighbourGraph:
    """Index the valid vectors of the most common dimension, for searches of up to `max_k` neighbours.

    See `select_valid_vectors` for which vectors are valid. After a warm-up phase with fewer candidates, all pairs in
    every neighbourhood are compared again and every improvement becomes a candidate. The build stops once an
    iteration updates at most `convergence_threshold` of the edges (`degree` per node). Identical vectors share one
    node, which stores only the ids a search can return: the `max_k` + 1 smallest.
    """
    vectors = materialize_and_release(select_valid_vectors(df))
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions = (length_counts.orderBy(desc("count"), "length").first() or [0])[0]
    indexed = _assign_node_ids(
        vectors.where(F.size("vector") == dimensions), max_k + 1, seed
    )
    nodes, num_nodes = materialize_with_metric(indexed, count("*"))

    member_bytes = (
        num_nodes * 2 * degree * np.dtype(np.int16).itemsize * max(dimensions, 64)
    )
    blocks = max(
        member_bytes // BLOCK_BYTES + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    graph = nodes.withColumn(
        "largest", evaluate_once(greatest(array_max("vector"), -array_min("vector")))
    ).selectExpr(
        "node",
        f"float(largest / {MAX_QUANTIZATION_LEVEL}) AS scale",
        f"transform(vector, x -> smallint(rint(x / largest * {MAX_QUANTIZATION_LEVEL}))) AS levels",
        f"transform(sequence(1, {degree}), draw -> pmod(xxhash64({seed}, node, draw), {max(num_nodes, 1)})) AS links",
        f"array_repeat(float('inf'), {degree}) AS distances",
    )
    for max_candidates, threshold in (ROUGH_OFFERS, ROUGH_SHARE), (
        degree,
        convergence_threshold,
    ):
        graph = graph.withColumn("fresh", array_repeat(lit(True), F.size("links")))
        num_updated = num_nodes * degree
        while num_updated > threshold * num_nodes * degree:
            with eager_shuffle_cleanup(df.sparkSession):
                new_edge_count = F.sum(F.size(array_remove("fresh", False)))
                graph, num_updated = materialize_with_metric(
                    _run_nn_descent_step(graph, degree, blocks, max_candidates),
                    new_edge_count,
                )

    # Add reverse edges for the search. An extra edge to the next node id (ids are random) keeps the graph connected.
    members = array_distinct(flatten(collect_list("members")))
    links = (
        _build_neighbourhoods(graph, degree).groupBy("hub").agg(members.alias("links"))
    )
    links = links.selectExpr(
        "hub AS node",
        f"sort_array(array_append(links, (hub + 1) % {max(num_nodes, 1)})) AS links",
    )
    return NeighbourGraph(
        materialize_and_release(nodes.join(links, "node")), num_nodes, dimensions, max_k
    )


def _assign_node_ids(vectors: DataFrame, max_ids_per_node: int, seed: int) -> DataFrame:
    smallest_ids = top_n_per_group(vectors, ["vector"], ["vec_id"], max_ids_per_node)
    distinct = smallest_ids.groupBy("vector").agg(
        sort_array(collect_list("vec_id")).alias("ids")
    )
    hashed = distinct.selectExpr(
        "*", "0 AS graph", "1 AS nodes", f"xxhash64({seed}, ids[0]) AS draw"
    )
    indexed = running_totals(hashed, ["graph"], ["draw", "ids"], ["nodes"])
    return indexed.selectExpr("nodes_so_far - 1 AS node", "vector", "ids").repartition(
        "node"
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return `members` lists for each centre node (`hub`): its out-neighbours and `degree` nearest in-neighbours."""
    edges = graph.selectExpr(
        "node", "inline(arrays_zip(links, distances, fresh)) AS (link, distance, fresh)"
    )
    incoming = top_n_per_group(
        edges, ["link"], ["distance", "node"], degree
    ).selectExpr("link AS hub", "node", "fresh")
    incoming = map_batches(
        incoming,
        _group_members_by_hub,
        "hub long, members array<long>, fresh array<boolean>",
    )
    return graph.selectExpr("node AS hub", "links AS members", "fresh").union(incoming)


def _group_members_by_hub(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collect consecutive rows per `hub` into lists. Ranked rows are already sorted; `collect_list` would re-sort."""
    for batch in batches:
        bounds = find_run_offsets(batch["hub"].to_numpy())
        list_columns = {
            "members": to_list_array(batch["node"], bounds),
            "fresh": to_list_array(batch["fresh"], bounds),
        }
        yield pa.record_batch({"hub": batch["hub"].take(bounds[:-1]), **list_columns})


def _group_hubs_by_member(block: pa.Table) -> pa.Table:
    """Return each `node` with its `hubs` in the block. Skips hubs with no new member, as they have no new pairs."""
    members, offsets = list_view(block["members"].combine_chunks())
    hubs = block["hub"].to_numpy()[offsets_to_parent_indices(offsets)]
    is_new = list_view(block["fresh"].combine_chunks())[0]
    active_idx = np.flatnonzero(np.isin(hubs, hubs[is_new]))
    active_idx = active_idx[np.argsort(members[active_idx])]
    bounds = find_run_offsets(members[active_idx])
    nodes = members[active_idx[bounds[:-1]]]
    encoded_hubs = np.where(is_new, ~hubs, hubs)[active_idx]
    return pa.table(
        {
            "node": nodes,
            "block": pa.repeat(block["block"][0], len(nodes)),
            "hubs": to_list_array(encoded_hubs, bounds),
        }
    )


def _run_nn_descent_step(
    graph: DataFrame, degree: int, blocks: int, ration: int
) -> DataFrame:
    def block_id(col_name: str) -> Column:
        return (col(col_name) % blocks).cast("int").alias("block")

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(blocks, "block").groupBy("block")

    # Each vector is shuffled once per block of neighbourhoods it belongs to. A negative hub id flags a new member.
    memberships = (
        group_by_block(
            _build_neighbourhoods(graph, degree).select("*", block_id("hub"))
        )
        .applyInArrow(_group_hubs_by_member, "node long, block int, hubs array<long>")
        .repartition(blocks, "node")
    )
    node_vectors = graph.selectExpr(
        *PASSTHROUGH_COLUMNS,
        f"coalesce(get(distances, {degree - 1}), float('inf')) AS worst",
    )
    candidates = group_by_block(
        memberships.join(node_vectors.hint("shuffle_hash"), "node")
    ).applyInArrow(
        lambda members: _compare_members(members, degree, ration),
        "node long, links array<long>, distances array<float>",
    )
    current = graph.select(
        *(col(name).alias(name) for name in graph.columns), block_id("node")
    )
    cogrouped = group_by_block(current).cogroup(
        group_by_block(candidates.select("*", block_id("node")))
    )
    schema = StructType(
        [
            *graph.select(*PASSTHROUGH_COLUMNS).schema,
            *graph.drop(*PASSTHROUGH_COLUMNS).schema.toNullable(),
        ]
    )
    return cogrouped.applyInArrow(
        lambda nodes, block_candidates: _merge(nodes, block_candidates, degree), schema
    )


def _compare_members(members: pa.Table, degree: int, ration: int) -> pa.Table:
    """Return each member's candidate neighbours, taking the `ration` nearest from each neighbourhood.

    A candidate must be closer than the member's farthest neighbour, and at least one of the pair must be new.
    """
    members = members.sort_by("node")
    nodes, scales, max_distances = (
        members[name].to_numpy() for name in ("node", "scale", "worst")
    )
    quantized = list_view(members["levels"].combine_chunks())[0].reshape(len(nodes), -1)
    encoded_hubs, offsets = list_view(members["hubs"].combine_chunks())
    hubs = np.unique(np.maximum(encoded_hubs, ~encoded_hubs), return_inverse=True)[1]
    membership_keys, inverse = np.unique(
        hubs * len(nodes) + offsets_to_parent_indices(offsets), return_inverse=True
    )
    hubs, rows = np.divmod(membership_keys, len(nodes))
    columns = np.arange(len(hubs)) - find_run_offsets(hubs)[hubs]
    member_matrix = np.full((hubs[-1] + 1, columns.max() + 1), -1)
    member_matrix[hubs, columns] = rows
    is_old = np.ones(member_matrix.shape, bool)
    is_old[hubs[inverse[encoded_hubs < 0]], columns[inverse[encoded_hubs < 0]]] = False

    candidates = []
    for start in range(0, len(member_matrix), NEIGHBOURHOOD_BATCH_SIZE):
        batch_rows = member_matrix[start : start + NEIGHBOURHOOD_BATCH_SIZE]
        batch_is_old = is_old[start : start + NEIGHBOURHOOD_BATCH_SIZE]
        sq_distances = _squared_distances(
            quantized[batch_rows], scales[batch_rows], batch_rows < 0
        )
        np.putmask(
            sq_distances,
            batch_is_old[:, :, None] & batch_is_old[:, None, :]
            | np.eye(member_matrix.shape[1], dtype=bool),
            np.inf,
        )
        is_candidate = sq_distances < max_distances[batch_rows][:, :, None]
        exceeds_limit = np.count_nonzero(is_candidate, axis=2) > ration
        if exceeds_limit.any():
            row_distances = sq_distances[exceeds_limit]
            is_candidate[exceeds_limit] = (
                row_distances
                <= np.partition(row_distances, ration - 1)[:, ration - 1, None]
            )
        candidate_idx = np.flatnonzero(is_candidate)
        hub, member, neighbour = np.unravel_index(candidate_idx, sq_distances.shape)
        candidates.append(
            (
                batch_rows[hub, member],
                batch_rows[hub, neighbour],
                np.abs(sq_distances.ravel()[candidate_idx]),
            )
        )
    rows, neighbours, distances = map(np.concatenate, zip(*candidates))
    nearest_idx = _nearest(rows, neighbours, distances, degree)
    bounds = find_run_offsets(rows[nearest_idx])
    list_columns = {
        "links": to_list_array(nodes[neighbours[nearest_idx]], bounds),
        "distances": to_list_array(distances[nearest_idx], bounds),
    }
    return pa.table({"node": nodes[rows[nearest_idx][bounds[:-1]]], **list_columns})


def _squared_distances(
    quantized: np.ndarray, scales: np.ndarray, is_padding: np.ndarray
) -> np.ndarray:
    """Compute pairwise squared distances per neighbourhood, centred on its first point so that float32 suffices."""
    with np.errstate(over="ignore", invalid="ignore"):
        points = quantized * scales[:, :, None]
        points = points - points[:, :1]
        sq_norms = np.where(
            is_padding, np.float32("inf"), np.einsum("hmd,hmd->hm", points, points)
        )
        sq_distances = points @ (-2 * points).transpose(0, 2, 1)
        sq_distances += sq_norms[:, :, None]
        sq_distances += sq_norms[:, None, :]
        return sq_distances


def _nearest(
    rows: np.ndarray, neighbours: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's `k` nearest distinct neighbours, sorted by row and distance.

    For duplicate pairs, the first occurrence is kept.
    """
    pair_keys = rows << 40 | neighbours
    pair_order = np.argsort(pair_keys)
    unique_idx = np.minimum.reduceat(
        pair_order, find_run_offsets(pair_keys[pair_order])[:-1]
    )
    sorted_idx = unique_idx[
        np.argsort(
            rows[unique_idx] << 32 | distances[unique_idx].view(np.int32), kind="stable"
        )
    ]
    bounds = find_run_offsets(rows[sorted_idx])
    return sorted_idx[
        np.arange(len(sorted_idx)) - np.repeat(bounds[:-1], np.diff(bounds)) < k
    ]


def _merge(nodes: pa.Table, candidates: pa.Table, degree: int) -> pa.Table:
    """Merge candidates into each node's neighbour list, keeping the `degree` nearest. New edges are flagged `fresh`."""
    nodes = nodes.sort_by("node")

    def flatten_edges(table: pa.Table) -> list[np.ndarray]:
        links, offsets = list_view(table["links"].combine_chunks())
        rows = np.searchsorted(nodes["node"].to_numpy(), table["node"].to_numpy())[
            offsets_to_parent_indices(offsets)
        ]
        return [rows, links, list_view(table["distances"].combine_chunks())[0]]

    current_edges = flatten_edges(nodes)
    candidate_edges = flatten_edges(candidates)
    # Distances for the same pair may differ by rounding. Sort ascending so the result is independent of input order.
    has_distance = np.isfinite(current_edges[2])
    candidate_order = np.argsort(candidate_edges[2])
    rows, links, distances = (
        np.concatenate([old[has_distance], new[candidate_order], old[~has_distance]])
        for old, new in zip(current_edges, candidate_edges)
    )
    nearest_idx = _nearest(rows, links, distances, degree)
    bounds = find_run_offsets(rows[nearest_idx])
    is_new = (nearest_idx >= has_distance.sum()) & np.isfinite(distances[nearest_idx])
    list_values = {
        "links": links[nearest_idx],
        "distances": distances[nearest_idx],
        "fresh": is_new,
    }
    passthrough = {name: nodes[name] for name in PASSTHROUGH_COLUMNS}
    return pa.table(
        passthrough
        | {name: to_list_array(values, bounds) for name, values in list_values.items()}
    )
