"""Validate model-fitting and approximate queries against brute force. Cluster labels are arbitrary and never asserted."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from operator import itemgetter

import numpy as np
import pytest
from pytest import approx

from tests import brute_force as brute
from tests.compare import assert_rows_equal, collect_as_dicts, run_sql
from tracesift.plans import fitting, ingest_sql, reports, scoring, streams
from tracesift.schema import SIGNATURE_FIELDS
from tracesift.session import overridden

first_record_key = itemgetter("message_id", "item_no")


@pytest.fixture
def data_dir(awkward_dir) -> str:
    return awkward_dir


def group_rows_by(rows: Iterable[Mapping], column: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def check_clusters(scored: list[dict], vectors: Mapping, k: int) -> None:
    """Assert that every vector is scored, about k clusters are used, and the error is close to that of the cluster means."""
    assert sorted(row["row_id"] for row in scored) == sorted(vectors)
    clusters = group_rows_by(scored, "cluster_id")
    max_clusters = min(k, brute.count_distinct(vectors.values()))
    assert (
        (max_clusters if k <= 3 else int(0.9 * max_clusters))
        <= len(clusters)
        <= max_clusters
    )

    expected_sse = 0.0
    for members in clusters.values():
        points = np.array([vectors[row["row_id"]] for row in members])
        expected_sse += np.square(points - points.mean(axis=0)).sum()
    tolerance = 1e-6 * len(scored)
    assert (
        expected_sse - tolerance
        <= sum(row["square_distance"] for row in scored)
        <= 1.01 * expected_sse + tolerance
    )

    results = {
        (
            vectors[row["row_id"]].round(9).tobytes(),
            row["cluster_id"],
            row["square_distance"],
        )
        for row in scored
    }
    assert len(results) == brute.count_distinct(vectors.values())


def check_outlier_flags(scored: list[dict], among: list[dict] | None = None) -> None:
    distances = np.array(
        [row["square_distance"] for row in (scored if among is None else among)]
    )
    for row in scored:
        assert row["is_outlier"] == ((distances > row["square_distance"]).sum() < 5)


def check_digest(
    decisions: list[dict],
    rows: list[dict],
    selected_column: str,
    max_clusters: int | None = None,
) -> None:
    assert sorted(row["row_id"] for row in decisions) == sorted(
        row["row_id"] for row in rows
    )
    rare_rows = [row for row in rows if row["number"] < 3]
    k = min((len(rows) - len(rare_rows)) // 2, max_clusters or len(rows))
    clustered = [row for row in decisions if row["cluster_id"] is not None]
    check_clusters(clustered, brute.vectors(rare_rows) if k > 1 else {}, k)
    for members in group_rows_by(clustered, "cluster_id").values():
        min_distance = min(row["square_distance"] for row in members)
        assert [row["square_distance"] for row in members if row[selected_column]] == [
            min_distance
        ]


def expected_signature_rows(data_dir: str) -> list[dict]:
    """Aggregate messages into signature rows, keyed by the message ID and item number of each group's first record."""
    records = sorted(
        run_sql(ingest_sql.PARSED_RECORDS, data_dir).to_pylist(), key=first_record_key
    )
    groups = defaultdict(list)
    for record in records:
        batch_end = np.datetime64(record["arrived_at"], "120s") + 1
        groups[batch_end, *(record[name] for name in SIGNATURE_FIELDS)].append(record)
    return [
        {
            **group[0],
            "row_id": first_record_key(group[0]),
            "date_time": key[0].item().isoformat(" ", "milliseconds"),
            "number": sum(record["stack_trace_01"] is not None for record in group),
        }
        for key, group in groups.items()
    ]


def test_detects_outliers_in_pending_signatures(spark, data_dir):
    scored = collect_as_dicts(fitting.detect_outliers(spark, data_dir))
    check_clusters(
        scored,
        brute.vectors(brute.split_consumed_and_pending(data_dir, "outliers")[1]),
        3,
    )
    check_outlier_flags(scored)


def test_logs_to_outliers_end_to_end(spark, data_dir):
    rows = expected_signature_rows(data_dir)
    scored = [
        {**row, "row_id": first_record_key(row)}
        for row in collect_as_dicts(fitting.logs_to_outliers(spark, data_dir))
    ]
    check_clusters(scored, brute.vectors(rows), 3)
    check_outlier_flags(scored)
    assert {(row["row_id"], row["number"]) for row in scored} <= {
        (row["row_id"], row["number"]) for row in rows
    }


def test_fitted_centroids_report_cluster_size_and_squared_error(spark, data_dir):
    entries = collect_as_dicts(fitting.fit_cluster_centres(spark, data_dir))
    centroids = brute.to_dense_centroids(entries)
    vectors = brute.vectors(brute.read_rows(data_dir, "signature_rows"))
    assert sorted(centroids) == [0, 1, 2] and len(entries) == 30_000
    columns = ("row_id", "cluster_id", "square_distance")
    scored = [
        dict(zip(columns, (row_id, *brute.nearest(vector, centroids))))
        for row_id, vector in vectors.items()
    ]
    check_clusters(scored, vectors, 3)
    for cluster, members in group_rows_by(scored, "cluster_id").items():
        [reported] = {
            (entry["members"], entry["squared_error"])
            for entry in entries
            if entry["cluster_id"] == cluster
        }
        assert reported == approx(
            (len(members), sum(row["square_distance"] for row in members))
        )


def test_multiple_clusters_reduce_squared_error(spark, data_dir):
    points = np.array(
        list(brute.vectors(brute.read_rows(data_dir, "signature_rows")).values())
    )
    baseline_sse = np.square(points - points.mean(axis=0)).sum()
    clusters_by_k = group_rows_by(
        collect_as_dicts(fitting.choose_cluster_count(spark, data_dir)), "k"
    )
    assert sorted(clusters_by_k) == [1, 2, 3, 5, 10, 20]
    for k, clusters in clusters_by_k.items():
        total_sse = sum(cluster["squared_error"] for cluster in clusters)
        assert len(clusters) <= k and sum(
            cluster["members"] for cluster in clusters
        ) == len(points)
        assert all(
            cluster["total_squared_error"] == approx(total_sse) for cluster in clusters
        )
        assert total_sse == approx(baseline_sse) if k == 1 else total_sse < baseline_sse


def test_seed_stability_scores_flagged_rows_with_every_seed(spark, data_dir):
    results = collect_as_dicts(fitting.outlier_seed_stability(spark, data_dir))
    for row_results in group_rows_by(results, "row_id").values():
        assert sorted(result["seed"] for result in row_results) == [10, 11, 12, 13, 14]
        assert (
            {result["votes"] for result in row_results}
            == {sum(result["flagged"] for result in row_results)}
            != {0}
        )
    for seed_results in group_rows_by(results, "seed").values():
        assert sum(result["flagged"] for result in seed_results) >= 5
        check_outlier_flags(
            [{**result, "is_outlier": result["flagged"]} for result in seed_results]
        )


def test_model_trained_on_history_scores_pending_rows(spark, data_dir):
    history, pending = brute.split_consumed_and_pending(data_dir, "outliers")
    scored = group_rows_by(
        collect_as_dicts(fitting.train_then_score_pending(spark, data_dir)),
        "is_history",
    )
    check_clusters(scored[True], brute.vectors(history), 3)
    check_outlier_flags(scored[True] + scored[False], among=scored[True])

    history_vectors = brute.vectors(history)
    pending_vectors = brute.vectors(pending, fitted_to=history)
    clusters = group_rows_by(scored[True], "cluster_id")
    means = {
        cluster: np.mean([history_vectors[row["row_id"]] for row in rows], axis=0)
        for cluster, rows in clusters.items()
    }
    distances = {row["row_id"]: row["square_distance"] for row in scored[False]}
    assert distances == approx(
        {
            row_id: brute.nearest(vector, means)[1]
            for row_id, vector in pending_vectors.items()
        },
        rel=0.02,
    )


def test_detects_outliers_on_normalized_vectors(spark, data_dir):
    vectors = brute.vectors(brute.read_rows(data_dir, "signature_rows"))
    scored = collect_as_dicts(fitting.unit_length_outliers(spark, data_dir))
    check_clusters(
        scored,
        {row_id: v / np.linalg.norm(v) for row_id, v in vectors.items() if v.any()},
        3,
    )
    check_outlier_flags(scored)
    assert all(0 <= row["square_distance"] <= 2 for row in scored)


def test_fits_separate_model_per_window(spark, data_dir):
    window_ends = run_sql(
        r"""SELECT row_id, time_bucket(INTERVAL 5 MINUTES, try_cast(date_time AS TIMESTAMP)) + INTERVAL 5 MINUTES AS e
            FROM signature_rows WHERE regexp_full_match(date_time, '.{19}\.\d{3}') AND e IS NOT NULL""",
        data_dir,
    )
    rows_by_id = {
        row["row_id"]: row for row in brute.read_rows(data_dir, "signature_rows")
    }
    rows_by_window = group_rows_by(window_ends.to_pylist(), "e")
    window_vectors = {
        end: brute.vectors([rows_by_id[row["row_id"]] for row in group])
        for end, group in rows_by_window.items()
    }
    scored = group_rows_by(
        collect_as_dicts(streams.stream_window_outliers(spark, data_dir)), "window_end"
    )
    assert scored.keys() == {end for end, vectors in window_vectors.items() if vectors}
    for end, members in scored.items():
        check_clusters(members, window_vectors[end], 3)
        check_outlier_flags(members)


def test_refined_centroids_match_lloyd_kmeans(spark, data_dir):
    centroids = brute.to_dense_centroids(brute.read_rows(data_dir, "preset_centres"))
    points = list(brute.vectors(brute.read_rows(data_dir, "signature_rows")).values())
    cluster_sizes, iterations = brute.run_lloyd_kmeans(points, centroids)
    expected = [
        (
            cluster,
            int(bucket),
            float(centroid[bucket]),
            cluster_sizes[cluster],
            iterations,
        )
        for cluster, centroid in centroids.items()
        for bucket in np.flatnonzero(centroid)
    ]
    assert_rows_equal(fitting.refine_preset_centres(spark, data_dir), expected)


def test_streaming_kmeans_updates_centroids_hourly(spark, data_dir):
    assert_rows_equal(
        streams.stream_update_centres(spark, data_dir),
        brute.compute_streaming_kmeans_scores(data_dir),
    )


def test_silhouette_scores_match_pairwise_computation(spark, data_dir, both_plans):
    points = list(brute.vectors(brute.read_rows(data_dir, "signature_rows")).values())
    centroids = brute.to_dense_centroids(brute.read_rows(data_dir, "preset_centres"))
    labels = np.array([brute.nearest(point, centroids)[0] for point in points])
    silhouettes = defaultdict(list)
    for label, distances in zip(
        labels, brute.pairwise_squared_distances(points, points)
    ):
        within = distances[labels == label].sum() / max((labels == label).sum() - 1, 1)
        between = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        silhouettes[int(label)].append(
            (between - within) / max(within, between)
            if (labels == label).sum() > 1
            else 0
        )
    expected = [
        (cluster, len(scores), float(np.mean(scores)))
        for cluster, scores in silhouettes.items()
    ]
    assert_rows_equal(scoring.cluster_silhouette(spark, data_dir), expected)


def test_approx_distance_quantiles_are_within_rank_tolerance(spark, data_dir):
    clusters = group_rows_by(
        collect_as_dicts(scoring.assign_to_centres(spark, data_dir)), "cluster_id"
    )
    quantiles = collect_as_dicts(scoring.approx_distance_quantiles(spark, data_dir))
    assert Counter(row["cluster_id"] for row in quantiles) == dict.fromkeys(clusters, 4)
    for row in quantiles:
        distances = np.sort(
            [member["square_distance"] for member in clusters[row["cluster_id"]]]
        )
        ranks = np.flatnonzero(distances == row["square_distance"]) + 1
        assert row["members"] == len(distances)
        assert (
            np.abs(ranks - len(distances) * row["percent_point"] / 100).min()
            <= 0.001 * len(distances) + 1
        )


@pytest.fixture(params=["awkward rows", "sample tables"])
def either_dir(request, data_dir, data_root) -> str:
    return data_dir if request.param == "awkward rows" else str(data_root / "sf0.01")


def test_approx_distinct_signature_counts_are_within_tolerance(spark, either_dir):
    signatures_by_period = defaultdict(list)
    for row in brute.read_rows(either_dir, "log_records"):
        hour = row["arrived_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            signatures_by_period[period].append(
                tuple(row[name] for name in SIGNATURE_FIELDS)
            )
    estimates = collect_as_dicts(reports.approx_distinct_signatures(spark, either_dir))
    assert len(estimates) == len(signatures_by_period)
    for row in estimates:
        signatures = signatures_by_period[row["grain"], row["period_start"]]
        assert row["records"] == len(signatures)
        assert row["distinct_signatures"] == approx(
            len(set(signatures)), rel=0.05, abs=2
        )


def test_finds_all_heavy_hitter_signatures(spark, either_dir):
    rows_with_trace = [
        row
        for row in brute.read_rows(either_dir, "log_records")
        if row["stack_trace_01"] is not None
    ]
    counts = Counter(
        tuple(row[name] for name in SIGNATURE_FIELDS) for row in rows_with_trace
    )
    expected = [
        (*key, count, len(rows_with_trace))
        for key, count in counts.items()
        if count >= 0.002 * len(rows_with_trace)
    ]
    assert_rows_equal(reports.approx_heavy_signatures(spark, either_dir), expected)


def test_approx_nearest_neighbour_is_within_tolerance_for_most_rows(spark, either_dir):
    history, pending = brute.split_consumed_and_pending(either_dir, "digest")
    known_vectors = brute.vectors(history, fitted_to=history + pending)
    queries = brute.vectors(
        [row for row in pending if row["number"] < 3], fitted_to=history + pending
    )
    min_distances = dict(
        zip(
            queries,
            brute.pairwise_squared_distances(
                list(queries.values()), list(known_vectors.values())
            ).min(axis=1),
        )
    )
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        "spark.sql.shuffle.partitions": "64",
    }
    with overridden(spark, small_batch_conf):
        matches = collect_as_dicts(reports.approx_nearest_known(spark, either_dir))
    assert sorted(match["row_id"] for match in matches) == sorted(queries)
    for match in matches:
        true_distance = brute.square_distance(
            queries[match["row_id"]], known_vectors[match["known_row_id"]]
        )
        assert match["square_distance"] == approx(true_distance, abs=1e-6)
        assert min_distances[match["row_id"]] > 1e-6 or match["square_distance"] == 0
    assert (
        np.mean(
            [
                match["square_distance"] <= 1.2 * min_distances[match["row_id"]] + 1e-6
                for match in matches
            ]
        )
        >= 0.95
    )
