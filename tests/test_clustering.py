"""Tests for centroids, k-means, outliers and neighbour search on data small enough to verify by hand or brute force."""

from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, expr, lit

from tests import brute_force as brute
from tests.compare import assert_rows_equal, assert_dataframes_equal, collect_as_dicts
from tracesift.functions.centre_set import MANY_CENTROIDS_THRESHOLD
from tracesift.operators.centres import (
    BroadcastCentres,
    Centres,
    ShuffledCentres,
    pack_entries,
    unpack_entries,
)
from tracesift.operators.cluster_reports import silhouettes
from tracesift.operators.kmeans import (
    CENTRES_PER_CELL,
    fit_centres,
    fit_variants,
    refine_centres,
    colocate_similar_points,
)
from tracesift.operators.neighbours import SearchConfig, find_nearest_known
from tracesift.operators.scores import (
    describe_outliers,
    flag_outliers,
    flag_representatives,
    model_errors,
)
from tracesift.schema import CENTROID_ENTRIES_SCHEMA
from tracesift.session import (
    BROADCAST_CENTROID_WEIGHTS,
    BROADCAST_LOOKUP_BYTES,
    TASK_ROWS,
    overridden,
)


def create_points_df(spark, coordinates):
    rows = [
        (point_id, list(range(len(point))), list(map(float, point)))
        for point_id, point in enumerate(coordinates, 1)
    ]
    return spark.createDataFrame(
        rows, "id bigint, buckets array<int>, weights array<double>"
    )


def make_blobs(num_points: int, num_clusters: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(0, 6, (num_clusters, 5))[
        rng.integers(0, num_clusters, num_points)
    ] + rng.normal(0, 1, (num_points, 5))


def test_ties_in_assignment_representatives_and_outliers(spark):
    points = create_points_df(
        spark,
        [(1, 0), (-1, 0), (0, 2), (0, 3), (10, 0), (10, 2), (10, 4), (10, 5), (5, 0)],
    )
    scored = Centres.of(
        spark.createDataFrame([(0, 0, 0.0), (1, 0, 10.0)], CENTROID_ENTRIES_SCHEMA)
    ).score(points)
    distances = [1.0, 1.0, 4.0, 9.0, 0.0, 4.0, 16.0, 25.0, 25.0]
    assert_rows_equal(scored, zip(range(1, 10), [0, 0, 0, 0, 1, 1, 1, 1, 0], distances))
    assert_rows_equal(model_errors(scored), [("all", 9, 85.0)])
    representatives = flag_representatives(scored, ["id"]).where("is_representative")
    assert_rows_equal(representatives.select("id", "cluster_rows"), [(1, 5), (5, 4)])
    outliers = describe_outliers(flag_outliers(scored), points.select("id"), ["id"])
    assert_rows_equal(
        outliers.select("id", "threshold", "is_headline"),
        [(n, 4.0, n == 8) for n in (3, 4, 6, 7, 8, 9)],
    )
    assert flag_outliers(scored.where("id < 5")).where("NOT is_outlier").isEmpty()


@pytest.mark.parametrize(
    "coordinates, clusters", [([], 0), ([()] * 3, 1), ([(1, 2)] * 50 + [(0, 0)], 2)]
)
def test_centroid_count_is_capped_by_distinct_vectors(spark, coordinates, clusters):
    points = create_points_df(spark, coordinates)
    centroids = fit_centres(points, 3)
    assert centroids.clusters().count() == clusters
    assert_rows_equal(
        centroids.assign(points).select("square_distance"), [(0.0,)] * len(coordinates)
    )


def test_empty_input_preserves_centroids_and_converges_in_one_iteration(spark):
    initial_entries = spark.createDataFrame([(4, 0, 1.5)], CENTROID_ENTRIES_SCHEMA)
    fit = refine_centres(create_points_df(spark, []), Centres.of(initial_entries))
    assert fit.iterations == 1
    assert_dataframes_equal(initial_entries, fit.centres.entries())


def test_centroid_moved_to_origin_is_retained(spark):
    with overridden(spark, {BROADCAST_CENTROID_WEIGHTS.setting: "1"}):
        points = create_points_df(spark, [()])
        centroids = spark.createDataFrame(
            [(4, 7, 1.0), (5, 7, 9.0)], CENTROID_ENTRIES_SCHEMA
        )
        assert_rows_equal(
            refine_centres(
                points, Centres.of(centroids), max_iterations=1
            ).centres.score(points),
            [(1, 4, 0.0)],
        )


def test_fit_matches_mllib_quality_and_is_independent_of_partitioning(spark):
    points = create_points_df(spark, make_blobs(6096, 4))
    fits = [
        fit_centres(points.repartition(num_partitions), 4) for num_partitions in (1, 7)
    ]
    assert_dataframes_equal(fits[0].entries(), fits[1].entries())
    mllib_model = KMeans(k=4, seed=10).fit(
        points.select(array_to_vector("weights").alias("features"))
    )
    assert (
        model_errors(fits[0].assign(points)).first().total_squared_error
        <= 1.01 * mllib_model.summary.trainingCost
    )


def test_fit_uses_all_points_in_every_iteration(spark):
    coordinates = np.random.default_rng(2).normal(0, 1, (5000, 3))
    points = create_points_df(spark, coordinates)
    initial, fitted = (
        np.array(
            [
                row[2]
                for row in sorted(
                    fit.entries().select("cluster_id", "bucket_no", "weight").collect()
                )
            ]
        )
        for fit in (fit_centres(points, 3, max_iterations=0), fit_centres(points, 3))
    )
    centroids = initial.reshape(3, 3)
    assert all(centroid in coordinates.tolist() for centroid in centroids.tolist())
    for _ in range(20):
        labels = brute.pairwise_squared_distances(coordinates, centroids).argmin(axis=1)
        previous, centroids = centroids, np.array(
            [coordinates[labels == label].mean(axis=0) for label in range(3)]
        )
    assert np.abs(centroids - previous).max() > 1e-4
    assert fitted == pytest.approx(centroids.ravel())


def test_cell_partitioned_fit_is_unchanged_by_large_data_plans(spark):
    points = create_points_df(spark, make_blobs(3000, 30))
    k = CENTRES_PER_CELL + 22
    expected = fit_centres(points, k).entries()
    with overridden(
        spark, {TASK_ROWS.setting: "0", BROADCAST_LOOKUP_BYTES.setting: "0"}
    ):
        assert_dataframes_equal(
            fit_centres(points.repartition(3), k).entries(), expected
        )


@pytest.mark.parametrize("count", [1100, 1300, 4000])
def test_large_k_leaves_few_empty_clusters(spark, count):
    k = 1174
    assert k > 2 * CENTRES_PER_CELL
    points = create_points_df(spark, make_blobs(count, 30))
    non_empty_clusters = (
        fit_centres(points, k).assign(points).select("cluster_id").distinct().count()
    )
    assert 0.97 * min(k, count) <= non_empty_clusters <= min(k, count)


@pytest.mark.parametrize(
    "limit, starts_as", [(4, ShuffledCentres), (20, BroadcastCentres)]
)
def test_fit_is_unchanged_when_centroids_exceed_broadcast_limit(
    spark, limit, starts_as
):
    points = create_points_df(spark, make_blobs(40, 2)).withColumn(
        "model", expr("array('a', 'b', 'none')[id % 3]")
    )
    initial_entries = [
        ("a", 4, 0, 1.0),
        ("a", 2, 1, 1.0),
        ("a", 3, 1, 1.0),
        ("a", 9, 7, 99.0),
        ("b", 0, 0, 0.0),
    ]
    initial_entries = spark.createDataFrame(
        initial_entries, f"model string, {CENTROID_ENTRIES_SCHEMA}"
    )
    expected = refine_centres(points, Centres.of(initial_entries))
    with overridden(spark, {BROADCAST_CENTROID_WEIGHTS.setting: str(limit)}):
        assert isinstance(Centres.of(initial_entries), starts_as)
        fit = refine_centres(points, Centres.of(initial_entries))
        assert (
            isinstance(fit.centres, ShuffledCentres)
            and fit.iterations == expected.iterations
        )
        assert_dataframes_equal(
            fit.centres.entries().where("weight != 0"),
            expected.centres.entries().where("weight != 0"),
        )
        assert_dataframes_equal(
            fit.centres.score(points), expected.centres.score(points)
        )


@pytest.mark.parametrize(
    "coordinates, clusters, expected",
    [
        ([(0,), (2,)], [5, 5], [(5, 2, 0.0)]),
        ([(0.1,)] * 4, [0, 0, 1, 1], [(0, 2, 0.0), (1, 2, 0.0)]),
        ([(0,), (1,), (3,)], [0, 0, 1], [(0, 2, (8 / 9 + 3 / 4) / 2), (1, 1, 0.0)]),
    ],
)
def test_undefined_silhouette_scores_default_to_zero(
    spark, coordinates, clusters, expected
):
    assigned = create_points_df(spark, coordinates).withColumn(
        "cluster_id", lit(clusters)[col("id") - 1].cast("bigint")
    )
    assert_rows_equal(silhouettes(assigned), expected)


def test_neighbour_search_recall_improves_with_lower_gain_threshold(spark):
    coordinates = np.random.default_rng(1).normal(0, 1, (400, 12))
    distances = brute.pairwise_squared_distances(coordinates[200:], coordinates[:200])
    recalls = []
    for min_gain in (1e9, 1.0):
        matches = collect_as_dicts(
            find_nearest_known(
                create_points_df(spark, coordinates),
                "id",
                col("id") <= 200,
                SearchConfig(min_gain, 1, 2),
            )
        )
        match_distances = {
            row["id"] - 201: distances[row["id"] - 201, row["known_id"] - 1]
            for row in matches
        }
        assert {
            row["id"] - 201: row["square_distance"] for row in matches
        } == pytest.approx(match_distances, abs=1e-6)
        recalls.append(
            np.mean(
                [
                    match_distances[i] == min_distance
                    for i, min_distance in enumerate(distances.min(axis=1))
                ]
            )
        )
    assert recalls[0] < recalls[1]


@pytest.mark.parametrize(
    "known, answers", [("false", {}), ("true", {}), ("id = 1", {0.0: 1, 2.0: 1})]
)
def test_neighbour_search_with_empty_or_tiny_query_and_known_sets(
    spark, known, answers
):
    matches = find_nearest_known(
        create_points_df(spark, [(), (), (1, 1)]), "id", expr(known)
    )
    assert (
        Counter(match["square_distance"] for match in collect_as_dicts(matches))
        == answers
    )


def test_entries_round_trip_through_one_row_per_centroid(spark):
    rows = [(model, i % 3, i, i / 7) for model in "ab" for i in range(90)]
    packed = pack_entries(
        spark.createDataFrame(rows, f"model string, {CENTROID_ENTRIES_SCHEMA}"),
        "weight",
    ).repartition(4)
    assert packed.count() == 6
    assert sorted(
        tuple(row.values())
        for row in unpack_entries(packed.toArrow(), "weight").to_pylist()
    ) == sorted(rows)


def test_only_changed_centroids_are_collected(spark):
    points = create_points_df(spark, [*((10 * i + 1, 1) for i in range(20)), (3, 1)])
    initial_entries = [
        (cluster_id, bucket, (10.0 * cluster_id + 1, 1.0)[bucket])
        for cluster_id in range(21)
        for bucket in (0, 1)
    ]
    centroids = Centres.of(
        spark.createDataFrame(initial_entries, CENTROID_ENTRIES_SCHEMA)
    )
    with mock.patch(
        "tracesift.operators.centres.unpack_entries", wraps=unpack_entries
    ) as unpack_spy:
        with overridden(spark, {TASK_ROWS.setting: "0"}):
            entries = refine_centres(
                points, centroids, max_iterations=1
            ).centres.entries()
    assert {
        row["cluster_id"]
        for row in unpack_spy.call_args.args[0].to_pylist()
        if max(row["bucket_no"]) >= 0
    } == {0}
    expected = [
        (0, 0, 2.0, 2),
        (0, 1, 1.0, 2),
        *((*entry, int(entry[0] < 20)) for entry in initial_entries[2:]),
    ]
    assert_rows_equal(
        entries.select("cluster_id", "bucket_no", "weight", "members"), expected
    )


def test_points_with_same_model_and_template_are_colocated(spark, large_data_plans):
    columns = (
        "string(id % 3) AS model",
        "array(int(id % 5), int(id + 5)) AS buckets",
        "array(1D, 9D) AS weights",
    )
    points = spark.range(600).selectExpr(*columns)
    colocated = colocate_similar_points(points)
    group_keys = [(row.model, row.buckets[0]) for row in colocated.collect()]
    assert (
        sum(key != next_key for key, next_key in zip(group_keys, group_keys[1:])) == 14
    )
    assert sorted(colocated.collect()) == sorted(points.collect())


def test_variants_on_shared_points_match_fits_on_replicated_points(spark):
    points = create_points_df(spark, make_blobs(200, 3))
    replicated = points.selectExpr("*", "explode(array(1, 3)) AS k").withColumn(
        "model", expr("string(k)")
    )
    expected = fit_centres(replicated, col("k"), col("k") + 5)
    assert_dataframes_equal(
        fit_variants(points, {"1": (1, 6), "3": (3, 8)}).entries(), expected.entries()
    )
    sums = Centres.of(expected.entries()).sum_nearest(replicated)
    assert_dataframes_equal(
        ShuffledCentres(expected.entries()).sum_nearest(points, for_all=True), sums
    )


def make_templated_points(spark, num_points: int):
    """Generate sparse points for three models, one of them tiny. Each encodes one of a few templates, a name and an ID."""
    rng = np.random.default_rng(6)
    buckets = rng.integers(0, [6, 40, 900], (num_points, 3)) + [0, 6, 46]
    weights = rng.integers(2, 6, (num_points, 3)) * [1.0, 0.5, 0.25]
    models = (
        [("tiny", 5)] * 3
        + [("small", 30)] * 400
        + [("large", MANY_CENTROIDS_THRESHOLD)] * (num_points - 403)
    )
    rows = [
        (*model, *vector)
        for model, *vector in zip(models, buckets.tolist(), weights.tolist())
    ]
    return spark.createDataFrame(
        rows + rows[::7],
        "model string, k int, buckets array<int>, weights array<double>",
    )


def test_tiled_fit_matches_untiled_fit_with_broadcast_or_shuffled_centroids(spark):
    points = make_templated_points(spark, 2400)
    expected = fit_centres(points, col("k"), max_iterations=5).entries()
    for limit, expected_type in (
        (BROADCAST_CENTROID_WEIGHTS.default, BroadcastCentres),
        (1500, ShuffledCentres),
    ):
        with overridden(
            spark,
            {TASK_ROWS.setting: "2000", BROADCAST_CENTROID_WEIGHTS.setting: str(limit)},
        ):
            with mock.patch.object(
                expected_type,
                "sum_nearest",
                side_effect=AssertionError("All points were summed again."),
            ):
                centroids = fit_centres(points, col("k"), max_iterations=5)
        assert isinstance(centroids, expected_type)
        assert_dataframes_equal(centroids.entries(), expected)
