"""Exact top-k cosine similarity search between many texts and one block of examples, over the full vocabulary."""

import numpy as np

from tracesift.functions.sparse import BLOCK_CELLS, SparseVectors
from tracesift.llm.kernels.arrays import lengths_to_offsets, lookup_sorted

# Terms in more than this fraction of a block's examples use a dense matrix product; the rest use an inverted index.
FREQUENT_TERM_THRESHOLD = 0.05

# Round similarities to this many decimals so that floating-point summation order cannot break ties.
DECIMALS = 12

# Neighbors with equal similarity are ordered by descending rank. Empty slots are all zeros.
VOTER_DTYPE = np.dtype(
    [("cosine", float), ("rank", np.int64), ("doc_id", np.int64), ("toxic", np.int32)]
)


class CosineBlock:
    """A searchable block of L2-normalized example `vectors`, with one `voters` record per example."""

    def __init__(self, vectors: SparseVectors, voters: np.ndarray):
        self._terms, term_ids, doc_freqs = np.unique(
            vectors.buckets, return_inverse=True, return_counts=True
        )
        vectors, is_frequent = SparseVectors(
            vectors.offsets, term_ids, vectors.weights
        ), doc_freqs > FREQUENT_TERM_THRESHOLD * len(vectors)
        self._column_of = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
        self._common = vectors.dense(self._column_of, np.count_nonzero(is_frequent))
        self._holders = vectors.only(~is_frequent).transposed(len(self._terms))
        self._voters = voters

    def improve(
        self,
        neighbors: np.ndarray,
        queries: SparseVectors,
        query_ranks: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Update the top-k `neighbors` of the `queries` at `rows` in place from this block, excluding self-matches."""
        batch_size = max(BLOCK_CELLS // sum(self._common.shape), 1)
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            similarities = self._cosines(queries.take(batch_rows))
            similarities[query_ranks[batch_rows, None] == self._voters["rank"]] = 0
            neighbors[batch_rows] = self._merged(neighbors[batch_rows], similarities)

    def _cosines(self, queries: SparseVectors) -> np.ndarray:
        term_ids = lookup_sorted(self._terms, queries.buckets)
        is_known = term_ids >= 0
        queries = SparseVectors(
            lengths_to_offsets(is_known)[queries.offsets],
            term_ids[is_known],
            queries.weights[is_known],
        )
        similarities = (
            queries.dense(self._column_of, self._common.shape[1]) @ self._common.T
        )
        postings = self._holders.take(queries.buckets)
        entry_indices = postings.owners()
        flat_indices = (
            queries.owners()[entry_indices] * len(self._voters) + postings.buckets
        )
        np.add.at(
            similarities.reshape(-1),
            flat_indices,
            queries.weights[entry_indices] * postings.weights,
        )
        return similarities.round(DECIMALS)

    def _merged(self, neighbors: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        num_queries, k = neighbors.shape
        kth_largest = np.partition(np.hstack([neighbors["cosine"], similarities]), -k)[
            :, -k, None
        ]
        rows, example_indices = np.nonzero(
            (similarities >= kth_largest) & (similarities > 0)
        )
        candidates = self._voters[example_indices]
        candidates["cosine"] = similarities[rows, example_indices]
        rows = np.append(np.repeat(np.arange(num_queries), k), rows)
        candidates = np.append(neighbors, candidates)
        order = np.lexsort((-candidates["rank"], -candidates["cosine"], rows))
        return candidates[
            order[
                np.searchsorted(rows[order], np.arange(num_queries))[:, None]
                + np.arange(k)
            ]
        ]
