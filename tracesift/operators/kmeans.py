"""Euclidean k-means for many models at once.

MLlib's `KMeans` fits one model per call, stores dense centres, accepts no initial centres, and gives results that
depend on the partitioning. The jobs here need a model per hour or window, a k that grows with the data, and warm
starts. Seeding and Lloyd's iterations therefore run as DataFrame jobs over all rows of all models together, and every
random draw is a hash of the data: the same rows and seed give the same centres, up to rounding, on any cluster.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    log1p,
    size,
    struct,
)

from tracesift.defaults import DECIMALS, MAX_ITERATIONS, SEED, TOLERANCE
from tracesift.functions.centre_set import MANY_CENTROIDS_THRESHOLD
from tracesift.functions.keys import hash_fraction
from tracesift.functions.sparse import SparseVectors, iter_distance_blocks
from tracesift.functions.tile import Tile
from tracesift.operators.centres import (
    CLUSTER_KEY,
    MODEL_COL,
    Centres,
    centre_entries,
    sort_by_similarity,
    model_column,
)
from tracesift.operators.features import similarity_sort_key
from tracesift.operators.ranking import running_totals, top_n_per_group
from tracesift.operators.tiled_fit import Tiles, packed_centres, refine_in_tiles, tiled
from tracesift.session import TASK_ROWS, materialize, materialize_with_metric

# Each seeding pass samples k + SPARE_CANDIDATES candidates.
SEEDING_PASSES = 3
SPARE_CANDIDATES = 32
# Candidates are partitioned into cells. A cell selects at most this many centres, each the best of TRIALS samples.
CENTRES_PER_CELL = 128
TRIALS = 6
# Approximate maximum number of points per partition of tiles.
PARTITION_POINTS = 250_000


@dataclass(frozen=True)
class FitResult:
    centres: Centres
    iterations: int


def refine_centres(
    points: DataFrame,
    centres: Centres,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    *,
    for_all: bool = False,
) -> FitResult:
    """Run Lloyd's iterations from `centres`, preserving their ids. Each iteration scans `points` once.

    A model stops once none of its centres moves by more than `tolerance`, or after `max_iterations`. With `for_all`,
    every point belongs to every model.
    """
    iterations = 0
    while iterations < max_iterations and not centres.settled:
        centres = centres.move(centres.sum_nearest(points, for_all=for_all), tolerance)
        iterations += 1
    return FitResult(centres, iterations)


def deduplicate_points(points: DataFrame, *model_params: Column) -> DataFrame:
    """Deduplicate each model's vectors and count their `copies`. Logs are repetitive, so this speeds up every pass."""
    return points.groupBy(
        model_column(points), *model_params, "buckets", "weights"
    ).agg(count("*").alias("copies"))


def colocate_similar_points(points: DataFrame) -> DataFrame:
    """Materialize points sorted by model and similarity, so a batch touches few centres and emits few partial sums."""
    return materialize(sort_by_similarity(points))


def fit_centres(
    points: DataFrame,
    k: Column | int,
    seed: Column | int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> Centres:
    """Fit `k` centres per model, or fewer if it has fewer distinct vectors. Duplicate points add weight.

    `k` and `seed` may be columns that are constant within a model. Seeding uses k-means|| (Bahmani et al., 2012).
    """
    model_params = lit(k).cast("bigint").alias("k"), lit(seed).cast("bigint").alias(
        "seed"
    )
    stats = expr(
        f"array(count(*), coalesce(max(k), 0), bigint(min({MODEL_COL}) < max({MODEL_COL})))"
    )
    distinct_points, (num_points, max_k, has_multiple_models) = materialize_with_metric(
        deduplicate_points(points, *model_params), stats
    )
    if num_points > TASK_ROWS.of(points.sparkSession):
        if max_k >= MANY_CENTROIDS_THRESHOLD:
            return _fit_in_tiles(distinct_points, num_points, max_k, max_iterations)
        if has_multiple_models:
            distinct_points = colocate_similar_points(distinct_points)
    return refine_centres(
        distinct_points, _init_centres(distinct_points, max_k), max_iterations
    ).centres


def fit_variants(points: DataFrame, variants: Mapping[str, tuple[int, int]]) -> Centres:
    """Fit one model per named (k, seed) pair, as in `fit_centres`. The shared points are materialized only once."""
    distinct_points = materialize(
        deduplicate_points(points.drop(MODEL_COL)).drop(MODEL_COL)
    )
    model_params = array(
        *(struct(*map(lit, (name, *params))) for name, params in variants.items())
    )
    model_points = distinct_points.select(
        inline(
            model_params.cast("array<struct<model: string, k: bigint, seed: bigint>>")
        ),
        "*",
    )
    return refine_centres(
        distinct_points,
        _init_centres(model_points, max(k for k, _ in variants.values())),
        for_all=True,
    ).centres


def _fit_in_tiles(
    distinct_points: DataFrame, num_points: int, max_k: int, max_iterations: int
) -> Centres:
    """Run the same seeding and iterations on tiles, which cache each point's nearest centre between passes."""
    num_cores = distinct_points.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(num_points / PARTITION_POINTS / num_cores)
    exponential_draws = {
        f"wait_{pass_index}": _wait(pass_index) for pass_index in range(SEEDING_PASSES)
    }
    with tiled(
        sort_by_similarity(distinct_points, num_partitions).withColumns(
            exponential_draws
        ),
        num_partitions,
    ) as tiles:
        centres = packed_centres(
            _pick_centres(_weighted_candidates_in_tiles(tiles, max_k))
        )[1]
        return refine_in_tiles(tiles, centres, max_iterations)


def _init_centres(distinct_points: DataFrame, max_k: int) -> Centres:
    return _as_centres(_pick_centres(_weighted_candidates(distinct_points, max_k)))[1]


def _pick_centres(candidates: DataFrame) -> DataFrame:
    schema = (
        "model string, cluster_id bigint, buckets array<int>, weights array<double>"
    )
    return (
        _partition_into_cells(candidates)
        .groupBy(MODEL_COL, "cell")
        .applyInArrow(_pick_in_cell, schema)
    )


def _as_centres(vectors: DataFrame) -> tuple[DataFrame, Centres]:
    vectors, num_entries = materialize_with_metric(vectors, F.sum(size("buckets") + 1))
    return vectors, Centres.of(
        centre_entries(vectors, list(CLUSTER_KEY)), most_rows=num_entries or 0
    )


def _weighted_candidates(distinct_points: DataFrame, max_k: int) -> DataFrame:
    """Sample candidates weighted by squared distance to earlier ones. `mass` counts the points nearest to each."""
    candidates = None
    assigned = distinct_points.withColumn("square_distance", lit(1.0))
    for pass_index in range(SEEDING_PASSES):
        sampling_key = _wait(pass_index) / (col("copies") * col("square_distance"))
        eligible_points = assigned.where("square_distance > 0").select(
            *distinct_points.columns, sampling_key.alias("time")
        )
        sampled = _sample_candidates(eligible_points, pass_index, max_k)
        candidates, centres = _as_centres(
            sampled if candidates is None else candidates.union(sampled)
        )
        assigned = centres.assign(distinct_points)
    cluster_sizes = assigned.groupBy(*CLUSTER_KEY).agg(F.sum("copies").alias("mass"))
    return candidates.join(cluster_sizes, list(CLUSTER_KEY))


def _weighted_candidates_in_tiles(tiles: Tiles, max_k: int) -> DataFrame:
    """Compute `_weighted_candidates` on tiles. Each pass computes distances only to its newly sampled candidates."""
    candidates = None
    for pass_index in range(SEEDING_PASSES):
        tiles = tiles.store()[0] if pass_index else tiles
        sampled, centres = packed_centres(
            _sample_candidates(
                _prefilter_candidates(tiles, pass_index), pass_index, max_k
            )
        )
        candidates = sampled if candidates is None else candidates.union(sampled)
        tiles = tiles.then(Tile.reopen).search(centres)

    def compute_cluster_sizes(tile: Tile) -> pa.Table:
        ids, labels = np.unique(tile.ids, return_inverse=True)
        cluster_sizes = np.bincount(labels, tile.copies).astype(np.int64)
        return pa.table(
            {
                MODEL_COL: pa.repeat(tile.model, len(ids)),
                "cluster_id": ids,
                "mass": cluster_sizes,
            }
        )

    cluster_sizes = tiles.each(
        compute_cluster_sizes, "model string, cluster_id bigint, mass bigint"
    )
    cluster_sizes = cluster_sizes.groupBy(*CLUSTER_KEY).agg(F.sum("mass").alias("mass"))
    return candidates.join(cluster_sizes, list(CLUSTER_KEY))


def _wait(pass_index: int) -> Column:
    """Return a point's exponential draw for a seeding pass. Dividing by its weight gives the sampling key, `time`."""
    return -log1p(-hash_fraction("seed", lit(pass_index), "buckets", "weights"))


def _sample_candidates(
    eligible_points: DataFrame, pass_index: int, max_k: int
) -> DataFrame:
    """Sample one pass's candidates. Taking the smallest exponential keys is weighted sampling without replacement."""
    ranked = top_n_per_group(
        eligible_points, [MODEL_COL], ["time"], max_k + SPARE_CANDIDATES
    )
    sampled = ranked.where(f"place <= k + {SPARE_CANDIDATES}")
    return sampled.withColumn(
        "cluster_id", expr(f"bigint(place) * {SEEDING_PASSES} + {pass_index}")
    ).drop("time", "place")


def _prefilter_candidates(tiles: Tiles, pass_index: int) -> DataFrame:
    """Return the points that could be sampled, with their sampling key `time`. A histogram avoids sorting the rest."""

    def compute_sampling_keys(tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sampling_weights = tile.copies * (
            tile.distances.round(DECIMALS) if pass_index else 1.0
        )
        eligible = np.flatnonzero(sampling_weights)
        sampling_keys = (
            tile.points[f"wait_{pass_index}"].to_numpy()[eligible]
            / sampling_weights[eligible]
        )
        # The leading bits of a double give log-scale histogram bins, eight per power of two.
        return eligible, sampling_keys, sampling_keys.view(np.int64) >> 49

    def build_histogram(tile: Tile) -> pa.Table:
        bins, counts = np.unique(compute_sampling_keys(tile)[2], return_counts=True)
        model = pa.repeat(tile.model, len(bins))
        k = pa.repeat(tile.points["k"][0], len(bins))
        return pa.table({MODEL_COL: model, "k": k, "band": bins, "runners": counts})

    bins = tiles.each(
        build_histogram, "model string, k bigint, band bigint, runners bigint"
    )
    bins = bins.groupBy(MODEL_COL, "k", "band").agg(F.sum("runners").alias("runners"))
    bins = bins.withColumn(
        "ahead",
        expr(f"sum(runners) OVER (PARTITION BY {MODEL_COL} ORDER BY band) - runners"),
    )
    cutoff_bins = dict(
        bins.where(f"ahead < k + {SPARE_CANDIDATES}")
        .groupBy(MODEL_COL)
        .max("band")
        .collect()
    )

    def filter_by_cutoff(tile: Tile) -> pa.Table:
        eligible, sampling_keys, point_bins = compute_sampling_keys(tile)
        mask = point_bins <= cutoff_bins.get(tile.model, 0)
        model_params = tile.points.select(["k", "seed"]).take(eligible[mask])
        vectors = tile.vectors.take(eligible[mask])
        columns = [
            pa.repeat(tile.model, len(vectors)),
            *model_params.columns,
            *vectors.to_arrow(),
            sampling_keys[mask],
        ]
        return pa.table(columns, [MODEL_COL, "k", "seed", "buckets", "weights", "time"])

    schema = "model string, k bigint, seed bigint, buckets array<int>, weights array<double>, time double"
    return tiles.each(filter_by_cutoff, schema)


def _partition_into_cells(candidates: DataFrame) -> DataFrame:
    """Partition each model's candidates into equal-sized cells of similar vectors, so task size doesn't grow with k."""
    keyed = candidates.select(
        "*", similarity_sort_key().alias("wording"), lit(1).alias("drawn")
    )
    numbered = running_totals(
        keyed, [MODEL_COL], ["wording", "cluster_id"], ["drawn"]
    ).drop("wording")
    # Cells are small but CPU-intensive, so set the partition count to stop AQE from coalescing them into one task.
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        numbered.withColumn(
            "cells", expr(f"ceil(least(k, drawn_in_group) / {CENTRES_PER_CELL})")
        )
        .withColumn(
            "cell",
            expr("(drawn_so_far - 1) * CAST(cells AS decimal(19)) div drawn_in_group"),
        )
        .repartition(num_partitions, MODEL_COL, "cell")
    )


def _pick_in_cell(candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("cluster_id")
    model, k, seed, cell, num_cells, num_candidates = (
        candidates[name][0].as_py()
        for name in (MODEL_COL, "k", "seed", "cell", "cells", "drawn_in_group")
    )
    vectors = SparseVectors.from_arrow(candidates["buckets"], candidates["weights"])
    num_centres = (
        len(vectors) if num_candidates <= k else len(range(cell, k, num_cells))
    )
    centres = _greedy_kmeans_plus_plus(
        vectors,
        candidates["mass"].to_numpy(),
        num_centres,
        np.random.default_rng([abs(seed), cell]),
    )
    ids = cell + num_cells * np.arange(len(centres))
    return pa.table(
        [pa.repeat(model, len(ids)), ids, *centres.to_arrow()],
        [*CLUSTER_KEY, "buckets", "weights"],
    )


def _greedy_kmeans_plus_plus(
    vectors: SparseVectors,
    point_weights: np.ndarray,
    num_centres: int,
    rng: np.random.Generator,
) -> SparseVectors:
    """Select centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples `TRIALS` vectors in proportion to their weighted squared distance to the nearest selected centre,
    and selects the one that reduces the error most.
    """
    distances = (
        np.vstack([block for _, block in iter_distance_blocks(vectors, vectors)])
        .round(DECIMALS)
        .clip(min=0)
    )
    np.fill_diagonal(distances, 0)
    selected = []
    sampling_weights = point_weights
    min_distances = np.full(len(vectors), np.inf)
    while len(selected) < num_centres and sampling_weights.any():
        trials = rng.choice(
            len(vectors), TRIALS, p=sampling_weights / sampling_weights.sum()
        )
        trial_distances = np.minimum(min_distances, distances[trials])
        best = np.argmin(trial_distances @ point_weights)
        selected.append(trials[best])
        min_distances = trial_distances[best]
        sampling_weights = point_weights * trial_distances[best]
    return vectors.take(np.array(selected))
