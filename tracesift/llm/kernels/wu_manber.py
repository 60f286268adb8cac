"""Wu-Manber multi-pattern search, vectorized over many cursors that scan the text in parallel.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994).
"""

from collections.abc import Iterator

import numpy as np

from tracesift.llm.kernels.arrays import HASH_MULTIPLIER, concat_ranges, slice_by_weight

BLOCK_BYTES = 8
LANE_BYTES = 512
COMPARISON_BATCH_SIZE = 1 << 18

# The shortest pattern limits the maximum shift, so patterns are searched in length classes with these lower bounds.
LENGTH_CLASSES = (16, 40)


def _first_bytes(
    words: np.ndarray, positions: np.ndarray, num_bytes: int | np.ndarray
) -> np.ndarray:
    return words[positions] >> np.asarray(64 - 8 * num_bytes, np.uint64)


class PatternSet:
    """Patterns delimited by `starts` and `stops` in `source`. Sources and texts use the `to_uint64_windows` format."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        class_ids = np.digitize(stops - starts, LENGTH_CLASSES)
        groups = [
            np.flatnonzero(class_ids == class_id) for class_id in np.unique(class_ids)
        ]
        self._classes = [
            (
                pattern_ids,
                _WuManberTables(source, starts[pattern_ids], stops[pattern_ids]),
            )
            for pattern_ids in groups
        ]

    def occurrences(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches as bounded batches of start positions and pattern IDs."""
        for pattern_ids, tables in self._classes:
            for positions, local_ids in tables.occurrences(text):
                yield positions, pattern_ids[local_ids]


class _WuManberTables:
    """The shift table and hash buckets over pattern prefixes, with the window size set by the shortest pattern."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, stops: np.ndarray):
        self._source = source
        self._starts = starts
        self._lengths = stops - starts
        self._window = min(int(self._lengths.min()), 255)
        self._block = min(BLOCK_BYTES, (self._window + 1) // 2)
        self._last = self._window - self._block
        self._bits = int(np.clip(np.log2(len(starts)) + 10, 16, 26))

        self._shifts = np.full(1 << self._bits, self._last + 1, np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._block_hashes(source, starts + offset)] = (
                self._last - offset
            )
        keys = self._bucket_keys(source, starts)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def occurrences(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        candidates = self._unshiftable(text)
        keys = self._bucket_keys(text, candidates)
        bucket_starts = np.searchsorted(self._keys, keys, "left")
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in slice_by_weight(counts, COMPARISON_BATCH_SIZE):
            positions = np.repeat(candidates[batch], counts[batch])
            pattern_ids = self._by_key[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]
            is_match = self._compare(text, positions, pattern_ids)
            yield positions[is_match], pattern_ids[is_match]

    def _block_hashes(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            _first_bytes(words, positions, self._block) * HASH_MULTIPLIER
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _bucket_keys(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Build a composite key from the hashes of each window's last block (the bucket ID) and its first block."""
        return self._block_hashes(
            words, positions + self._last
        ) << self._bits | self._block_hashes(words, positions)

    def _unshiftable(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate window positions, where the shift table gives a shift of zero."""
        num_positions = max(len(text) - self._window, 0)
        cursors = np.arange(0, num_positions, LANE_BYTES)
        lane_ends = np.minimum(cursors + LANE_BYTES, num_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(text, cursors + self._last)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _compare(
        self, text: np.ndarray, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        starts = self._starts[pattern_ids]
        lengths = self._lengths[pattern_ids]
        is_match = positions + lengths < len(text)
        pending, offset = np.flatnonzero(is_match), 0
        while len(pending):
            num_bytes = np.minimum(lengths[pending] - offset, 8)
            text_bytes = _first_bytes(text, positions[pending] + offset, num_bytes)
            is_match[pending] = text_bytes == _first_bytes(
                self._source, starts[pending] + offset, num_bytes
            )
            offset += 8
            pending = pending[is_match[pending] & (lengths[pending] > offset)]
        return is_match
