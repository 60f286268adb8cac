import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_rows_equal, collect_as_dicts
from tests.llm.made_up import create_df
from tracesift.llm import neighbour_graph
from tracesift.llm.graph_search import search_graph
from tracesift.llm.neighbour_graph import NeighbourGraph, build_graph
from tracesift.llm.queries import nearest_embeddings

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    ids, vectors = map(np.array, zip(*rows))
    results = []
    for query_id, query_vector in queries:
        distances = np.sqrt(((vectors - query_vector) ** 2).sum(axis=1))
        nearest = [row for row in np.lexsort((ids, distances)) if ids[row] != query_id][
            :k
        ]
        results += [
            (query_id, rank, int(ids[row]), float(distances[row]))
            for rank, row in enumerate(nearest, 1)
        ]
    return results


def recall(retrieved: list[dict], ground_truth: list[tuple]) -> float:
    distances = {
        (row["query_id"], row["vec_id"]): list(row.values())[3] for row in retrieved
    }
    assert len(distances) == len(ground_truth)
    return np.mean(
        [
            distances.get((query_id, vec_id)) == pytest.approx(distance, rel=1e-12)
            for query_id, _, vec_id, distance in ground_truth
        ]
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    duplicates = [(vec_id, [1.0, 1.0]) for vec_id in range(40, 10, -1)]
    valid_rows = [*duplicates, (1, [1.0, 2.0]), (2, [2.0, 1.0]), (3, [1e30, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    embeddings_df = create_df(
        spark,
        [
            *valid_rows,
            valid_rows[-1],
            *enumerate(invalid_vectors, 100),
            (None, [1.0, 1.1]),
        ],
        EMBEDDINGS_SCHEMA,
    )
    embeddings_df = embeddings_df.selectExpr("*", "0 AS node", "0 AS vector")
    assert_rows_equal(
        search_graph(build_graph(embeddings_df), embeddings_df, 10),
        exact_neighbours(valid_rows, valid_rows, 10),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_neighbours(spark, count):
    vectors = [(vec_id, [vec_id + 1.0]) for vec_id in range(count)]
    embeddings_df = create_df(spark, vectors, EMBEDDINGS_SCHEMA)
    assert_rows_equal(
        search_graph(build_graph(embeddings_df), embeddings_df, 10),
        exact_neighbours(vectors, vectors, 10) if count else [],
    )


def test_held_out_query_recall_on_clustered_data(spark):
    rng = np.random.default_rng(1)
    points = list(
        enumerate(
            (
                rng.normal(size=(1540, 8)) + 20 * rng.normal(size=(7, 8)).repeat(220, 0)
            ).tolist()
        )
    )
    queries = points[::40]
    indexed = [point for point in points if point[0] % 40]
    graph = build_graph(create_df(spark, indexed, EMBEDDINGS_SCHEMA), degree=12)
    neighbours_df = search_graph(
        graph, create_df(spark, queries, EMBEDDINGS_SCHEMA), 10, beam_width=24
    )
    assert (
        recall(collect_as_dicts(neighbours_df), exact_neighbours(indexed, queries, 10))
        >= 0.95
    )


def test_beam_widens_to_maintain_recall_on_poorly_connected_graph(spark):
    points = list(enumerate(np.random.default_rng(2).normal(size=(900, 64)).tolist()))
    paired_nodes = [(node, vector, [node], [node ^ 1]) for node, vector in points]
    nodes_df = create_df(
        spark,
        paired_nodes,
        "node long, vector array<double>, ids array<long>, links array<long>",
    )
    neighbours_df = search_graph(
        NeighbourGraph(nodes_df, 900, 64, 10),
        create_df(spark, points[::30], EMBEDDINGS_SCHEMA),
        10,
    )
    assert (
        recall(
            collect_as_dicts(neighbours_df), exact_neighbours(points, points[::30], 10)
        )
        >= 0.9
    )


def test_query_recall(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pylist()
    rows = [(row["vec_id"], row["embedding"]) for row in embeddings]
    ground_truth = exact_neighbours(
        rows, [row for row in rows if row[0] % 100 == 0], 10
    )
    assert (
        recall(
            collect_as_dicts(nearest_embeddings(spark, str(data_root / "sf0.1"))),
            ground_truth,
        )
        >= 0.95
    )


def build_star_graph(spark, num_nodes: int) -> DataFrame:
    """Build an intermediate graph of collinear points: node 0 links to node 1, and all other nodes link to node 0."""
    rows = [
        (node, 1.0, [node], [int(node == 0)], [float(max(node, 1) ** 2)], [True])
        for node in range(num_nodes)
    ]
    array_columns_ddl = "levels array<smallint>, links array<long>, distances array<float>, fresh array<boolean>"
    return create_df(spark, rows, f"node long, scale float, {array_columns_ddl}")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skewed_hub_neighbourhood_is_truncated_before_shuffle(spark):
    neighbourhoods_df = neighbour_graph._build_neighbourhoods(
        build_star_graph(spark, 500), 3
    )
    assert "Partial" in get_executed_plan(neighbourhoods_df).partition("Exchange")[2]
    assert_rows_equal(
        neighbourhoods_df.where("hub = 0").selectExpr("explode(members)").distinct(),
        [(1,), (2,), (3,)],
    )
    assert neighbourhoods_df.count() == 502


def test_nn_descent_step_uses_one_task_per_block_without_aggregation(spark):
    refined_df = neighbour_graph._run_nn_descent_step(
        build_star_graph(spark, 5), degree=2, blocks=3, ration=2
    )
    assert "Aggregate" not in get_executed_plan(refined_df)
    # Only nodes 1 and 2 are compared, because they are the two nearest neighbours of node 0.
    expected = [(0, [1], 0), (1, [0, 2], 1), (2, [1, 0], 2), (3, [0], 0), (4, [0], 1)]
    assert_rows_equal(
        refined_df.selectExpr("node", "links", "spark_partition_id()"), expected
    )


@pytest.mark.parametrize(
    "fresh, expected", [(True, {1: [4], 2: [4], 3: [~4]}), (False, {})]
)
def test_vectors_are_not_shuffled_to_neighbourhoods_without_new_members(
    fresh, expected
):
    array_columns = {
        "members": [[1, 2], [1, 5], [3]],
        "fresh": [[False, False], [False, False], [fresh]],
    }
    hubs_by_member = neighbour_graph._group_hubs_by_member(
        pa.table({"hub": [4, 6, 4], **array_columns, "block": [0, 0, 0]})
    )
    assert {row["node"]: row["hubs"] for row in hubs_by_member.to_pylist()} == expected


def test_duplicate_ids_keep_smallest_valid_vector(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [3.0, 3.0])]
    embeddings_df = create_df(
        spark,
        [
            *valid_rows,
            *valid_rows,
            (1, [9.0, 9.0]),
            (2, None),
            (3, []),
            (None, [1.0, 1.0]),
        ],
        EMBEDDINGS_SCHEMA,
    )
    assert_rows_equal(
        search_graph(build_graph(embeddings_df), embeddings_df, 10),
        exact_neighbours(valid_rows, valid_rows, 10),
    )
