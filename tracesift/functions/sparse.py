"""NumPy operations on a batch of sparse vectors within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tracesift.defaults import DECIMALS

# Approximate number of elements per block when computing distances.
BLOCK_CELLS = 1 << 20
# Maximum number of elements in the dense matrix of the centres' common buckets.
DENSE_CELLS = 1 << 23
# Approximate cost of one product via the inverted index, relative to one in a matrix multiplication.
INDEX_COST = 400


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size)."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in compressed sparse row (CSR) layout: vector i has entries [`offsets[i]`, `offsets[i + 1]`)."""

    offsets: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_arrow(
        cls, buckets: pa.Array | pa.ChunkedArray, weights: pa.Array | pa.ChunkedArray
    ) -> SparseVectors:
        if isinstance(buckets, pa.ChunkedArray):
            buckets = buckets.combine_chunks()
            weights = weights.combine_chunks()
        sizes = buckets.value_lengths().to_numpy()
        return cls(
            _offsets(sizes), buckets.flatten().to_numpy(), weights.flatten().to_numpy()
        )

    @classmethod
    def from_entries(
        cls,
        num_vectors: int,
        row_indices: np.ndarray,
        buckets: np.ndarray,
        weights: np.ndarray,
    ) -> SparseVectors:
        """Build `num_vectors` vectors from unordered entries, summing those with the same row and bucket."""
        num_buckets = int(buckets.max(initial=0)) + 1
        flat_indices = row_indices.astype(np.int64) * num_buckets + buckets
        if num_vectors * num_buckets <= 4 * len(flat_indices):
            cells = np.flatnonzero(np.bincount(flat_indices))
            totals = np.bincount(flat_indices, weights)[cells].astype(float)
        else:
            cells, inverse = np.unique(flat_indices, return_inverse=True)
            totals = np.bincount(inverse, weights, len(cells)).astype(float)
        sizes = np.bincount(cells // num_buckets, minlength=num_vectors)
        return cls(_offsets(sizes), (cells % num_buckets).astype(np.int32), totals)

    def to_arrow(self) -> tuple[pa.Array, pa.Array]:
        offsets = pa.array(self.offsets, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, self.buckets
        ), pa.ListArray.from_arrays(offsets, self.weights)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def square_norms(self) -> np.ndarray:
        return np.bincount(self.owners(), self.weights**2, len(self)).astype(float)

    def take(self, indices: np.ndarray) -> SparseVectors:
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        entry_indices = _concat_ranges(starts, sizes)
        return SparseVectors(
            _offsets(sizes), self.buckets[entry_indices], self.weights[entry_indices]
        )

    def followed_by(self, other: SparseVectors) -> SparseVectors:
        offsets = np.append(self.offsets, other.offsets[1:] + self.offsets[-1])
        return SparseVectors(
            offsets,
            np.append(self.buckets, other.buckets),
            np.append(self.weights, other.weights),
        )

    def absolute(self) -> SparseVectors:
        return SparseVectors(self.offsets, self.buckets, np.abs(self.weights))

    def only(self, bucket_mask: np.ndarray) -> SparseVectors:
        """Filter each vector to the buckets selected by `bucket_mask`."""
        return self.where(bucket_mask[self.buckets])

    def where(self, entry_mask: np.ndarray) -> SparseVectors:
        """Filter each vector to the entries selected by `entry_mask`."""
        return SparseVectors(
            _offsets(entry_mask)[self.offsets],
            self.buckets[entry_mask],
            self.weights[entry_mask],
        )

    def transposed(self, num_buckets: int) -> SparseVectors:
        """Return the transpose: for each bucket, the indices and weights of the vectors that contain it."""
        order = np.argsort(
            self.buckets.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        return SparseVectors(
            _offsets(np.bincount(self.buckets, minlength=num_buckets)),
            self.owners()[order],
            self.weights[order],
        )

    def distinct(self) -> tuple[SparseVectors, np.ndarray]:
        """Return the deduplicated vectors and each original vector's index among them."""
        entries = np.column_stack((self.buckets, self.weights))
        buffers = [
            None,
            pa.py_buffer(self.offsets * 2 * entries.itemsize),
            pa.py_buffer(entries.tobytes()),
        ]
        as_bytes = pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
        inverse = as_bytes.dictionary_encode().indices.to_numpy()
        return self.take(np.unique(inverse, return_index=True)[1]), inverse

    def plus(self, other: SparseVectors, factors: np.ndarray) -> SparseVectors:
        """Return `self[i] + factors[i] * other[i]` for each vector i."""
        row_indices = other.owners()
        has_nonzero_factor = factors[row_indices] != 0
        return SparseVectors.from_entries(
            len(self),
            np.concatenate((self.owners(), row_indices[has_nonzero_factor])),
            np.concatenate((self.buckets, other.buckets[has_nonzero_factor])),
            np.concatenate(
                (
                    self.weights,
                    (other.weights * factors[row_indices])[has_nonzero_factor],
                )
            ),
        )

    def sum_by(
        self, labels: np.ndarray, num_labels: int, factors: np.ndarray
    ) -> SparseVectors:
        """Sum the vectors by label, weighting each by its factor."""
        row_indices = self.owners()
        return SparseVectors.from_entries(
            num_labels,
            labels[row_indices],
            self.buckets,
            self.weights * factors[row_indices],
        )

    def min_hashes(self, seed: int, num_hashes: int) -> np.ndarray:
        """Return a weighted MinHash sketch of `num_hashes` buckets per vector, padded with -1.

        Buckets are taken in a random order that favours large squared weights. The more weight two vectors share,
        the longer the common prefix of their sketches tends to be.
        """
        draws = np.random.default_rng(seed).exponential(
            size=self.buckets.max(initial=0) + 1
        )
        row_indices = self.owners()
        order = np.lexsort((-(self.weights**2) / draws[self.buckets], row_indices))
        ranks = np.arange(len(order)) - self.offsets[row_indices]
        in_sketch = ranks < num_hashes
        hashes = np.full((len(self), num_hashes), -1, np.int32)
        hashes[row_indices[in_sketch], ranks[in_sketch]] = self.buckets[
            order[in_sketch]
        ]
        return hashes

    def dense(self, bucket_to_column: np.ndarray, num_columns: int) -> np.ndarray:
        """Convert to a dense matrix using `bucket_to_column`, dropping buckets that map to -1."""
        column_indices = bucket_to_column[self.buckets]
        is_mapped = column_indices >= 0
        matrix = np.zeros((len(self), num_columns))
        matrix[self.owners()[is_mapped], column_indices[is_mapped]] = self.weights[
            is_mapped
        ]
        return matrix


def iter_distance_blocks(
    rows: SparseVectors, centres: SparseVectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into `rows` and the matrix of their squared distances to `centres`, in blocks of bounded size.

    Log texts have a few very common words and a long tail of ids. Common buckets use one matrix multiplication
    and the tail uses an inverted index from bucket to centres, so the vectors are never fully densified.
    """
    num_buckets = (
        int(max(rows.buckets.max(initial=0), centres.buckets.max(initial=0))) + 1
    )
    centres_per_bucket = np.bincount(centres.buckets, minlength=num_buckets)
    pair_counts = centres_per_bucket * np.bincount(rows.buckets, minlength=num_buckets)
    common_buckets = np.flatnonzero(
        pair_counts * INDEX_COST > len(rows) * (len(centres) + 32)
    )
    common_buckets = common_buckets[
        np.argsort(-pair_counts[common_buckets], kind="stable")[
            : DENSE_CELLS // len(centres)
        ]
    ]
    bucket_to_column = np.full(num_buckets, -1)
    bucket_to_column[common_buckets] = np.arange(len(common_buckets))

    # Two extra columns let the matrix multiplication add both squared norms as well.
    right = -2 * centres.dense(bucket_to_column, len(common_buckets) + 2)
    right[:, -2], right[:, -1] = centres.square_norms(), 1

    centres_per_bucket[(bucket_to_column >= 0) | (pair_counts == 0)] = 0
    index_entries = np.flatnonzero(centres_per_bucket[centres.buckets])
    index_entries = index_entries[
        np.argsort(centres.buckets[index_entries], kind="stable")
    ]
    index_starts = _offsets(centres_per_bucket)
    index_centres = centres.owners()[index_entries]
    index_weights = centres.weights[index_entries]

    cells_per_row = (
        np.bincount(rows.owners(), centres_per_bucket[rows.buckets], len(rows))
        + len(centres)
        + len(common_buckets)
    )
    split_points = (
        np.flatnonzero(
            np.diff(np.cumsum(cells_per_row) // max(BLOCK_CELLS, right.size))
        )
        + 1
    )
    for row_indices in np.split(np.arange(len(rows)), split_points):
        block = rows.take(row_indices)
        left = block.dense(bucket_to_column, len(common_buckets) + 2)
        left[:, -2], left[:, -1] = 1, block.square_norms()
        distances = left @ right.T
        match_counts = centres_per_bucket[block.buckets]
        match_indices = _concat_ranges(index_starts[block.buckets], match_counts)
        flat_indices = (
            np.repeat(block.owners() * len(centres), match_counts)
            + index_centres[match_indices]
        )
        np.add.at(
            distances.reshape(-1),
            flat_indices,
            np.repeat(-2 * block.weights, match_counts) * index_weights[match_indices],
        )
        yield row_indices, distances


def argmin_with_tolerance(distances: np.ndarray) -> np.ndarray:
    """Return, for each row, the first column that equals the row's minimum to `DECIMALS` decimal places."""
    minimum = distances.min(axis=1)
    tie_threshold = np.maximum(
        minimum, np.round(minimum, DECIMALS) + 0.5 * 10.0**-DECIMALS
    )
    return (distances <= tie_threshold[:, None]).argmax(axis=1)


def nearest(
    rows: SparseVectors,
    centres: SparseVectors,
    excluded_centres: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's nearest centre index, squared distance to it, and squared distance to its excluded centre.

    Distances equal to `DECIMALS` decimal places are ties, broken by lowest centre index. `excluded_centres` gives
    one centre to exclude per row, or -1 for none. The distance is infinite where there is no such centre.
    """
    labels = np.zeros(len(rows), np.int64)
    min_distances = np.zeros(len(rows))
    excluded_distances = np.full(len(rows), np.inf)
    for row_indices, distances in iter_distance_blocks(rows, centres):
        if excluded_centres is not None:
            rows_with_exclusion = np.flatnonzero(excluded_centres[row_indices] >= 0)
            excluded_cells = (
                rows_with_exclusion,
                excluded_centres[row_indices[rows_with_exclusion]],
            )
            excluded_distances[row_indices[rows_with_exclusion]] = distances[
                excluded_cells
            ]
            distances[excluded_cells] = np.inf
        labels[row_indices] = argmin_with_tolerance(distances)
        min_distances[row_indices] = distances[
            np.arange(len(row_indices)), labels[row_indices]
        ]
    return labels, np.maximum(min_distances, 0), np.maximum(excluded_distances, 0)


def group_indices_by_key(
    keys: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs."""
    encoded = (
        keys.combine_chunks() if isinstance(keys, pa.ChunkedArray) else keys
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), groups)
