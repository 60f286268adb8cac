"""Exact nearest-centroid search that scales to thousands of centroids by pruning whole groups.

Similar centroids are grouped, and each group stores its minimum and maximum absolute weight per bucket. A vector's
distance to those ranges is a lower bound on its distance to every centroid in the group. Exact distances are computed
only for groups whose lower bound doesn't exceed the vector's best distance so far. Bounds cannot separate the many
centroids of one frequent message template, so groups that are candidates for much of a batch are searched together,
by template. The grouping affects only performance, never the result.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

from tracesift.defaults import DECIMALS
from tracesift.functions.sparse import BLOCK_CELLS, SparseVectors, argmin_with_tolerance
from tracesift.functions.wordings import TemplateSearch

# Number of buckets per centroid in the sort key used for grouping.
SORT_DEPTH = 12
# Maximum number of groups, which caps the memory used by their weight ranges.
MAX_GROUPS = 2048
# Groups that are candidates for more than this fraction of a batch are searched by template, if that is cheaper.
POPULAR_FRACTION = 0.04
# Approximate overhead of searching one group for one vector, in distance computations.
VISIT_COST = 400
# Buckets in more than this fraction of a group's centroids use a dense matrix product; the rest use an inverted index.
FREQUENT_BUCKET_THRESHOLD = 0.2
# Lower bounds are summed in single precision, in chunks of about this many entries.
BOUND_ENTRIES = 4096
# Bounds are reduced by this fraction of their squared terms, so rounding error never prunes the nearest centroid.
BOUND_MARGIN = 1e-3


class CentroidGroupIndex:
    """Nearest-neighbour index over `centroids`. `measured` counts the distances computed."""

    def __init__(self, centroids: SparseVectors):
        self._centres = centroids
        # The last bucket is unused by any centroid and serves as the overflow for all higher bucket indices.
        self._width = int(centroids.buckets.max(initial=0)) + 2
        self._members = _group_similar_centroids(centroids)
        self._sizes = np.array([len(members) for members in self._members])
        self._groups: dict[int, _CentroidGroup] = {}
        ranges = [
            _compute_weight_ranges(centroids.take(members), self._width)
            for members in self._members
        ]
        self._least, self._largest = (
            np.ascontiguousarray(np.array(limits).T) for limits in zip(*ranges)
        )
        self._least_norms = np.einsum("bg,bg->g", self._least, self._least, dtype=float)
        self.measured = 0

    def nearest(
        self, rows: SparseVectors, upper_bounds: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid index and squared distance, matching `sparse.nearest`.

        A row with no centroid within its upper bound may get any distance above that bound.
        """
        upper_bounds = (
            np.full(len(rows), np.inf) if upper_bounds is None else upper_bounds
        )
        chunks = np.array_split(
            np.arange(len(rows)),
            len(rows) * len(self._members) // (4 * BLOCK_CELLS) + 1,
        )
        nearest_idx, min_distances = zip(
            *(
                self._search(rows.take(row_idx), upper_bounds[row_idx])
                for row_idx in chunks
            )
        )
        return np.concatenate(nearest_idx), np.maximum(np.concatenate(min_distances), 0)

    def _search(
        self, rows: SparseVectors, upper_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        norms = rows.square_norms()
        clipped = SparseVectors(
            rows.offsets,
            np.minimum(rows.buckets, self._width - 1).astype(np.intp),
            rows.weights,
        )
        nearest_idx = np.zeros(len(rows), np.int64)
        min_distances = np.full(len(rows), np.inf)

        def update_nearest(
            row_idx: np.ndarray, centroid_idx: np.ndarray, distances: np.ndarray
        ) -> None:
            new = distances.round(DECIMALS)
            old = min_distances[row_idx].round(DECIMALS)
            is_better = (new < old) | (new == old) & (
                centroid_idx < nearest_idx[row_idx]
            )
            nearest_idx[row_idx[is_better]], min_distances[row_idx[is_better]] = (
                centroid_idx[is_better],
                distances[is_better],
            )

        def search_group(group_id: int, row_idx: np.ndarray) -> None:
            members = self._members[group_id]
            group = self._group(group_id)
            self.measured += len(row_idx) * len(members)
            for start in range(0, len(row_idx), group.rows_at_once):
                chunk = row_idx[start : start + group.rows_at_once]
                local_idx, distances = group.nearest(clipped.take(chunk), norms[chunk])
                update_nearest(chunk, members[local_idx], distances)

        lower_bounds = self._bounds(clipped)
        unbounded_idx = np.flatnonzero(np.isinf(upper_bounds))
        initial_groups = lower_bounds[unbounded_idx].argmin(axis=1)
        for group_id in np.unique(initial_groups):
            search_group(group_id, unbounded_idx[initial_groups == group_id])
        is_candidate = (
            lower_bounds
            < (np.minimum(min_distances, upper_bounds) + 2 * 10.0**-DECIMALS).astype(
                np.float32
            )[:, None]
        )
        is_candidate[unbounded_idx, initial_groups] = False

        rows_per_group = is_candidate.sum(axis=0)
        popular_groups = np.flatnonzero(rows_per_group > POPULAR_FRACTION * len(rows))
        group_search_cost = rows_per_group[popular_groups] @ (
            self._sizes[popular_groups] + VISIT_COST
        )
        if group_search_cost > BLOCK_CELLS:
            members = np.sort(
                np.concatenate([self._members[group_id] for group_id in popular_groups])
            )
            row_idx = np.flatnonzero(is_candidate[:, popular_groups].any(axis=1))
            template_search = TemplateSearch(
                rows.take(row_idx), self._centres.take(members)
            )
            if template_search.cost < group_search_cost:
                local_idx, distances = template_search.nearest()
                update_nearest(row_idx, members[local_idx], distances)
                self.measured += template_search.measured
                rows_per_group[popular_groups] = 0
        for group_id in np.flatnonzero(rows_per_group):
            search_group(group_id, np.flatnonzero(is_candidate[:, group_id]))
        return nearest_idx, min_distances

    def _group(self, group_id: int) -> _CentroidGroup:
        if group_id not in self._groups:
            self._groups[group_id] = _CentroidGroup(
                self._centres.take(self._members[group_id]), self._width
            )
        return self._groups[group_id]

    def _bounds(self, rows: SparseVectors) -> np.ndarray:
        """Compute a lower bound per row and group: the zero vector's bound plus a delta for each entry in the row."""
        bounds = np.empty((len(rows), len(self._members)), np.float32)
        sizes = np.diff(rows.offsets)
        weights = np.abs(rows.weights).astype(np.float32)
        keys = rows.buckets << 32 | weights.view(np.uint32)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes + 1) // BOUND_ENTRIES)) + 1
        )
        for start, end in zip([0, *split_points], [*split_points, len(rows)]):
            # Similar rows share most of their entries, so compute each distinct (bucket, weight) pair only once.
            terms, term_idx = np.unique(
                keys[rows.offsets[start] : rows.offsets[end]], return_inverse=True
            )
            term_weights = terms.astype(np.uint32).view(np.float32)[:, None]
            min_weights = self._least[terms >> 32]
            deltas = (
                term_weights
                - np.minimum(
                    np.maximum(term_weights, min_weights), self._largest[terms >> 32]
                )
            ) ** 2 - min_weights**2
            indicators = np.zeros((end - start, len(terms)), np.float32)
            indicators[
                np.repeat(np.arange(end - start), sizes[start:end]), term_idx
            ] = 1
            bounds[start:end] = indicators @ (deltas - BOUND_MARGIN * term_weights**2)
        bounds += ((1 - BOUND_MARGIN) * self._least_norms).astype(np.float32)
        return bounds


class _CentroidGroup:
    def __init__(self, centroids: SparseVectors, num_buckets: int):
        is_frequent = np.bincount(centroids.buckets, minlength=num_buckets) > max(
            FREQUENT_BUCKET_THRESHOLD * len(centroids), 1
        )
        # All infrequent buckets map to one extra column of zeros.
        num_columns = np.count_nonzero(is_frequent)
        self._column_of = np.where(
            is_frequent, np.cumsum(is_frequent) - 1, num_columns
        ).astype(np.int32)
        self._common = (
            -2 * centroids.only(is_frequent).dense(self._column_of, num_columns + 1).T
        )
        self._holders = centroids.only(~is_frequent).transposed(num_buckets)
        self._norms = centroids.square_norms()
        self._is_indexed = np.diff(self._holders.offsets) > 0
        self.rows_at_once = max(BLOCK_CELLS // (8 * sum(self._common.shape)), 1)

    def nearest(
        self, rows: SparseVectors, norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        (num_columns, num_centroids), row_idx = self._common.shape, rows.owners()
        dense_rows = np.zeros(len(rows) * num_columns)
        dense_rows[row_idx * num_columns + self._column_of[rows.buckets]] = rows.weights
        distances = dense_rows.reshape(-1, num_columns) @ self._common
        indexed_entries = np.flatnonzero(self._is_indexed[rows.buckets])
        postings = self._holders.take(rows.buckets[indexed_entries])
        counts = np.diff(postings.offsets)
        flat_idx = (
            np.repeat(row_idx[indexed_entries] * num_centroids, counts)
            + postings.buckets
        )
        np.add.at(
            distances.reshape(-1),
            flat_idx,
            np.repeat(-2 * rows.weights[indexed_entries], counts) * postings.weights,
        )
        distances += self._norms
        distances += norms[:, None]
        nearest_idx = argmin_with_tolerance(distances)
        return nearest_idx, distances[np.arange(len(rows)), nearest_idx]


def _compute_weight_ranges(
    centroids: SparseVectors, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum absolute centroid weight for each bucket."""
    weights = np.abs(centroids.weights).astype(np.float32)
    max_weights = np.zeros(num_buckets, np.float32)
    np.maximum.at(max_weights, centroids.buckets, weights)
    min_weights = max_weights * (
        np.bincount(centroids.buckets, minlength=num_buckets) == len(centroids)
    )
    np.minimum.at(min_weights, centroids.buckets, weights)
    return min_weights, max_weights


def _group_similar_centroids(centroids: SparseVectors) -> list[np.ndarray]:
    """Return each group's centroid indices in ascending order.

    Centroids are sorted by their dominant buckets and split where adjacent sort keys share the shortest prefix.
    """
    keys = _rank_dominant_buckets(centroids)
    order = np.lexsort(keys.T[::-1])
    prefix_lengths = np.logical_and.accumulate(
        keys[order[1:]] == keys[order[:-1]], axis=1
    ).sum(axis=1)
    prefix_lengths = np.append(prefix_lengths, -1)
    min_size = max(isqrt(len(centroids)) // 8, len(centroids) // MAX_GROUPS) + 1
    max_size = max(2 * isqrt(len(centroids)), 2 * min_size)
    split_points = [0]
    while split_points[-1] + min_size < len(centroids):
        candidates = prefix_lengths[
            split_points[-1] + min_size - 1 : split_points[-1] + max_size
        ]
        split_points.append(
            split_points[-1]
            + min_size
            + np.flatnonzero(candidates == candidates.min())[-1]
        )
    return [
        np.sort(members) for members in np.split(order, split_points) if len(members)
    ]


def _rank_dominant_buckets(centroids: SparseVectors) -> np.ndarray:
    """Return the first `SORT_DEPTH` ranks of each centroid's dominant buckets, padded with -1.

    A bucket is dominant if the centroid's weight exceeds half of the bucket's typical weight. Buckets are ranked by
    descending variance across all centroids, so that template tokens come first and ids last.
    """
    weights = np.abs(centroids.weights)
    sums = np.bincount(centroids.buckets, weights)
    square_sums = np.bincount(centroids.buckets, weights**2)
    ranks = np.argsort(
        np.argsort(sums**2 / len(centroids) - square_sums, kind="stable")
    )
    dominant = centroids.where(
        2 * weights * sums[centroids.buckets] > square_sums[centroids.buckets]
    )
    centroid_idx = dominant.owners()
    sorted_ranks = np.sort(centroid_idx << 32 | ranks[dominant.buckets]).astype(
        np.int32
    )
    key_positions = np.arange(len(centroid_idx)) - dominant.offsets[centroid_idx]
    within_depth = key_positions < SORT_DEPTH
    keys = np.full(
        (len(centroids), SORT_DEPTH), -1, np.min_scalar_type(-len(ranks) - 1)
    )
    keys[centroid_idx[within_depth], key_positions[within_depth]] = sorted_ranks[
        within_depth
    ]
    return keys
