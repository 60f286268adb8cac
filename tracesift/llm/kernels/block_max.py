"""Exact top-k dot product search using an inverted index that stores each term's maximum weight per block of examples.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011).
"""

import numpy as np

from tracesift.llm.kernels.arrays import concat_ranges, find_run_offsets

BLOCK_SIZE = 32
INITIAL_BLOCKS = 8


class BlockMaxIndex:
    """Inverted index over postings with positive weights. Term and example ids are 0-based."""

    def __init__(
        self,
        terms: np.ndarray,
        example_ids: np.ndarray,
        weights: np.ndarray,
        vocabulary_size: int,
    ):
        order = np.lexsort((example_ids, terms))
        terms = terms[order]
        self._weights = weights[order]
        blocks, self._seats = np.divmod(example_ids[order], BLOCK_SIZE)
        # An entry is one term's postings in one block.
        self._postings = find_run_offsets(terms, blocks)
        entry_starts = self._postings[:-1]
        self._blocks, self._maxima = blocks[entry_starts], np.maximum.reduceat(
            self._weights, entry_starts
        )
        self._entries = np.searchsorted(
            terms[entry_starts], np.arange(vocabulary_size + 1)
        )
        self.blocks_scored = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` examples by positive dot product, breaking ties by the lower id.

        Blocks are scored in growing batches, by descending upper bound, until no remaining block can reach the top k.
        """
        counts = self._entries[terms + 1] - self._entries[terms]
        entries = concat_ranges(self._entries[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._blocks[entries]
        upper_bounds = np.bincount(blocks, query_weights * self._maxima[entries])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = INITIAL_BLOCKS
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            batch_positions = np.full(len(upper_bounds), -1)
            batch_positions[batch] = np.arange(len(batch))
            in_batch = np.flatnonzero(batch_positions[blocks] >= 0)
            products = self._score(
                entries[in_batch],
                query_weights[in_batch],
                batch_positions[blocks[in_batch]],
            )
            self.blocks_scored += len(batch)

            candidates = np.flatnonzero(
                products >= scores[-1] if len(top_ids) == k else products
            )
            top_ids = np.append(
                top_ids,
                batch[candidates // BLOCK_SIZE] * BLOCK_SIZE + candidates % BLOCK_SIZE,
            )
            scores = np.append(scores, products[candidates])
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids, scores = top_ids[order], scores[order]
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_ids, scores

    def _score(
        self,
        entries: np.ndarray,
        query_weights: np.ndarray,
        batch_positions: np.ndarray,
    ) -> np.ndarray:
        counts = self._postings[entries + 1] - self._postings[entries]
        postings = concat_ranges(self._postings[entries], counts)
        score_indices = (
            np.repeat(batch_positions * BLOCK_SIZE, counts) + self._seats[postings]
        )
        return np.bincount(
            score_indices, np.repeat(query_weights, counts) * self._weights[postings]
        )
