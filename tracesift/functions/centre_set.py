"""A model's centroids as NumPy arrays, with the k-means assignment and update steps for a batch of points."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracesift.functions.centre_groups import CentroidGroupIndex
from tracesift.functions.sparse import SparseVectors, nearest
from tracesift.functions.wordings import TemplateSearch

# Sentinel buckets used to aggregate a cluster's row count and squared error alongside its vector sums.
JOINED, SQUARED_ERROR = -1, -2
# Sentinel bucket that replaces all of a cluster's sums with its row count when the centroid already equals the mean.
UNCHANGED = -3
# Relative tolerance for floating-point differences caused by summation order.
ROUNDING_TOLERANCE = 1e-12
# A sum below this fraction of its terms' total magnitude is treated as zero.
CANCELLATION_TOLERANCE = 1e-10

# Up to this many centroids, brute force is the fastest search. The results are the same.
FEW_CENTROIDS_THRESHOLD = 64
# With at least this many centroids, building a group index is worth the cost.
MANY_CENTROIDS_THRESHOLD = 400


@dataclass(frozen=True)
class CentroidSet:
    """Centroids sorted by ascending `ids`. `members` holds the number of points averaged into each centroid."""

    ids: np.ndarray
    members: np.ndarray
    vectors: SparseVectors

    @classmethod
    def from_entries(cls, entries: pa.Table) -> CentroidSet:
        ids, first_idx, centroid_idx = np.unique(
            entries["cluster_id"].to_numpy(), return_index=True, return_inverse=True
        )
        vectors = SparseVectors.from_entries(
            len(ids),
            centroid_idx,
            entries["bucket_no"].to_numpy(),
            entries["weight"].to_numpy(),
        )
        return cls(ids, entries["members"].to_numpy()[first_idx], vectors)

    @classmethod
    def from_arrays(cls, arrays: tuple[np.ndarray, ...]) -> CentroidSet:
        ids, member_counts, *vector_arrays = arrays
        return cls(ids, member_counts, SparseVectors(*vector_arrays))

    def to_arrays(self) -> tuple[np.ndarray, ...]:
        """Return plain arrays that an executor can read from a broadcast without importing this package."""
        return (
            self.ids,
            self.members,
            self.vectors.offsets,
            self.vectors.buckets,
            self.vectors.weights,
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> CentroidSet:
        """Build a set from rows in `to_table` format, in any order. Rows with the same cluster id are summed."""
        ids, labels = np.unique(table["cluster_id"].to_numpy(), return_inverse=True)
        member_counts = np.bincount(labels, table["members"].to_numpy()).astype(
            np.int64
        )
        vectors = SparseVectors.from_arrow(table["buckets"], table["weights"])
        if len(ids) == len(labels):
            return cls(ids, member_counts, vectors.take(np.argsort(labels)))
        return cls(
            ids, member_counts, vectors.sum_by(labels, len(ids), np.ones(len(labels)))
        )

    def to_table(self) -> pa.Table:
        buckets, weights = self.vectors.to_arrow()
        return pa.table(
            {
                "cluster_id": self.ids,
                "members": self.members,
                "buckets": buckets,
                "weights": weights,
            }
        )

    @property
    def size(self) -> int:
        """The number of stored weights plus the number of centroids."""
        return len(self.vectors.weights) + len(self.ids)

    def take(self, indices: np.ndarray) -> CentroidSet:
        return CentroidSet(
            self.ids[indices], self.members[indices], self.vectors.take(indices)
        )

    def distances_to(self, points: SparseVectors, ids: np.ndarray) -> np.ndarray:
        """Return each point's squared distance to its corresponding centroid in `ids`."""
        centroid_idx = np.searchsorted(self.ids, ids)
        point_idx = points.owners()
        keys, weights, norms = self._entries
        lookup_keys = centroid_idx[point_idx] << 32 | points.buckets
        entry_idx = np.searchsorted(keys, lookup_keys)
        terms = points.weights * (
            points.weights - 2 * weights[entry_idx] * (keys[entry_idx] == lookup_keys)
        )
        return np.maximum(
            norms[centroid_idx] + np.bincount(point_idx, terms, len(points)), 0
        )

    def match_within(
        self, points: SparseVectors, upper_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid id and squared distance.

        A point with no centroid within its upper bound may get any distance above that bound.
        """
        nearest_idx, distances = self._nearest(points, upper_bounds)
        return self.ids[nearest_idx], distances

    def match(
        self, points: SparseVectors, excluded_ids: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest non-excluded centroid id, and its squared distances to that and the excluded one."""
        if excluded_ids.null_count == len(points):
            unique_points, inverse_idx = points.distinct()
            nearest_idx, distances = self._nearest(unique_points)
            return (
                self.ids[nearest_idx[inverse_idx]],
                distances[inverse_idx],
                np.full(len(points), np.inf),
            )
        excluded_idx = (
            pc.index_in(excluded_ids, pa.array(self.ids)).fill_null(-1).to_numpy()
        )
        nearest_idx, distances, excluded_distances = nearest(
            points, self.vectors, excluded_idx
        )
        return self.ids[nearest_idx], distances, excluded_distances

    def sum_nearest(
        self, points: SparseVectors, point_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Sum point weights into `total` by nearest centroid and bucket, with each cluster's row count and squared error."""
        nearest_idx, distances = self._nearest(points)
        assigned_idx, labels = np.unique(nearest_idx, return_inverse=True)
        sums = points.sum_by(labels, len(assigned_idx), point_counts)
        assigned_counts = np.bincount(labels, point_counts)
        squared_error = np.bincount(labels, point_counts * distances)
        return {
            "cluster_id": self.ids[
                np.concatenate(
                    (assigned_idx[sums.owners()], assigned_idx, assigned_idx)
                )
            ],
            "bucket_no": np.concatenate(
                (
                    sums.buckets,
                    np.repeat(np.int32([JOINED, SQUARED_ERROR]), len(assigned_idx)),
                )
            ),
            "total": np.concatenate((sums.weights, assigned_counts, squared_error)),
        }

    def is_mean(
        self, ids: np.ndarray, sums: SparseVectors, assigned_counts: np.ndarray
    ) -> np.ndarray:
        """Return whether each centroid in `ids` equals the mean `sums / assigned_counts`, within rounding tolerance."""
        residuals = sums.plus(
            self.vectors.take(np.searchsorted(self.ids, ids)), -assigned_counts
        )
        return residuals.square_norms() <= ROUNDING_TOLERANCE**2 * sums.square_norms()

    def moved(self, totals: pa.Table, keep_members: bool) -> tuple[CentroidSet, float]:
        """Recompute the cluster means from `totals`. Return the updated centroids and the largest centroid shift."""
        centroid_idx = np.searchsorted(self.ids, totals["cluster_id"].to_numpy())
        buckets = totals["bucket_no"].to_numpy()
        sums = totals["total"].to_numpy()
        num_centroids = len(self.ids)
        assigned_counts = np.bincount(
            centroid_idx, sums * (buckets == JOINED), num_centroids
        )
        member_counts = assigned_counts + (
            self.members
            if keep_members
            else np.bincount(centroid_idx, sums * (buckets == UNCHANGED), num_centroids)
        )
        is_feature = buckets >= 0
        contributions = SparseVectors.from_entries(
            num_centroids,
            centroid_idx[is_feature],
            buckets[is_feature],
            sums[is_feature] / member_counts[centroid_idx[is_feature]],
        )
        vectors = contributions.plus(
            self.vectors, 1 - assigned_counts / np.maximum(member_counts, 1)
        )
        updated_idx = np.flatnonzero(assigned_counts)
        shifts = (
            vectors.take(updated_idx)
            .plus(self.vectors.take(updated_idx), np.full(len(updated_idx), -1.0))
            .square_norms()
        )
        return CentroidSet(self.ids, member_counts.astype(np.int64), vectors), np.sqrt(
            shifts.max(initial=0)
        )

    def changed(self, deltas: CentroidSet) -> tuple[CentroidSet, CentroidSet, float]:
        """Apply member count and vector sum `deltas`. Return all centroids, those that moved, and the largest shift.

        A centroid whose cluster becomes empty keeps its position.
        """
        member_counts = self.members.copy()
        updated_idx = np.searchsorted(self.ids, deltas.ids)
        member_counts[updated_idx] += deltas.members
        nonempty_idx = np.flatnonzero(member_counts[updated_idx])
        updated_idx = updated_idx[nonempty_idx]
        delta_sums = deltas.vectors.take(nonempty_idx)
        previous = self.take(updated_idx)
        sums = delta_sums.plus(previous.vectors, previous.members)
        # Drop the floating-point residue left in a bucket once the last point that used it leaves the cluster.
        magnitudes = delta_sums.absolute().plus(
            previous.vectors.absolute(), previous.members
        )
        sums = sums.where(
            np.abs(sums.weights) >= CANCELLATION_TOLERANCE * magnitudes.weights
        )
        means = SparseVectors(
            sums.offsets,
            sums.buckets,
            sums.weights / member_counts[updated_idx][sums.owners()],
        )
        shifts = means.plus(
            previous.vectors, np.full(len(updated_idx), -1.0)
        ).square_norms()
        source_idx = np.arange(len(self.ids))
        source_idx[updated_idx] = len(self.ids) + np.arange(len(updated_idx))
        updated = CentroidSet(
            self.ids, member_counts, self.vectors.followed_by(means).take(source_idx)
        )
        return (
            updated,
            updated.take(updated_idx[shifts > 0]),
            float(np.sqrt(shifts.max(initial=0))),
        )

    def _nearest(
        self, points: SparseVectors, upper_bounds: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self.ids) <= FEW_CENTROIDS_THRESHOLD:
            return nearest(points, self.vectors)[:2]
        if len(self.ids) < MANY_CENTROIDS_THRESHOLD:
            return TemplateSearch(points, self.vectors).nearest()
        return self._groups.nearest(points, upper_bounds)

    @cached_property
    def _entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted (centroid, bucket) keys and their weights, each ending in a sentinel, plus the squared centroid norms."""
        keys = np.append(
            self.vectors.owners() << 32 | self.vectors.buckets, len(self.ids) << 32
        )
        return keys, np.append(self.vectors.weights, 0), self.vectors.square_norms()

    @cached_property
    def _groups(self) -> CentroidGroupIndex:
        return CentroidGroupIndex(self.vectors)
