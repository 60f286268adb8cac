"""Code lengths under prediction by partial matching (PPM), using escape method C, exclusions and static counts.

An n-gram is a byte and its preceding bytes, packed into an integer after a leading sentinel 1 bit. Its context is the
n-gram without its last byte, so the empty context is 1.
"""

import numpy as np

from tracesift.llm.kernels.arrays import lookup_sorted, to_uint64_windows

MAX_ORDER = 6
EMPTY_CONTEXT = 1

# Entry n is the sentinel bit for an n-byte string, which is also the smallest packed value of that length.
LEADING_ONES = 1 << 8 * np.arange(MAX_ORDER + 2)


def extract_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int, start: int, stop: int
) -> np.ndarray:
    """Return one n-gram per byte of `data[start:stop]`, with up to `order` bytes of context from the same text."""
    lookback = min(start, order)
    words = to_uint64_windows(
        np.concatenate(
            [np.zeros(order - lookback, np.uint8), data[start - lookback : stop]]
        )
    )[: stop - start]
    ngrams = (words >> np.uint64(8 * (7 - order))).view(np.int64)
    ngrams |= LEADING_ONES[order + 1]
    for context_length in range(order):
        positions = offsets[:-1] + context_length
        positions = (
            positions[
                (positions < offsets[1:]) & (positions >= start) & (positions < stop)
            ]
            - start
        )
        ngrams[positions] = _last_bytes(ngrams[positions], context_length + 1)
    return ngrams


def _last_bytes(packed: np.ndarray, num_bytes: int | np.ndarray) -> np.ndarray:
    return packed & (LEADING_ONES[num_bytes] - 1) | LEADING_ONES[num_bytes]


def _drop_first_byte(packed: np.ndarray) -> np.ndarray:
    """Remove the first byte of each packed string."""
    return _last_bytes(packed, np.searchsorted(LEADING_ONES, packed, "right") - 2)


class ContextTree:
    """N-gram counts of every order for one language. Each n-gram's lower-order suffix must also be present."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        sort_indices = np.argsort(ngrams)
        self._grams = ngrams[sort_indices]
        counts = counts[sort_indices]
        self._contexts, nodes = np.unique(self._grams >> 8, return_inverse=True)
        # Each array has a trailing zero, so unknown n-grams and contexts (index -1) resolve to zero.
        self._counts = np.append(counts, 0)
        size = len(self._contexts) + 1
        self._totals = np.bincount(nodes, counts, size)
        self._variety = np.bincount(nodes, minlength=size)
        self._ruled_out = np.bincount(
            nodes,
            self._counts[lookup_sorted(self._grams, _drop_first_byte(self._grams))],
            size,
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context.

        If the byte is unseen in a context, the model escapes to the next shorter context and excludes the bytes seen in
        the longer one. Escaping from an unknown context costs no bits. After the empty context, the model falls back to
        a uniform distribution over unseen bytes.
        """
        bits = np.zeros(len(ngrams))
        rows = np.arange(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        while len(rows):
            nodes = lookup_sorted(self._contexts, ngrams >> 8)
            counts = self._counts[lookup_sorted(self._grams, ngrams)]
            num_distinct = self._variety[nodes]
            denominator = self._totals[nodes] - excluded_counts + num_distinct
            bits[rows] += np.log2(
                np.maximum(denominator, 1)
                / np.maximum(np.where(counts > 0, counts, num_distinct), 1)
            )
            is_empty_context = ngrams >> 8 == EMPTY_CONTEXT
            is_unseen = (counts == 0) & is_empty_context
            bits[rows[is_unseen]] += np.log2(256 - num_distinct[is_unseen])
            needs_backoff = (counts == 0) & ~is_empty_context
            rows = rows[needs_backoff]
            ngrams = _drop_first_byte(ngrams[needs_backoff])
            excluded_counts = self._ruled_out[nodes[needs_backoff]]
        return bits
