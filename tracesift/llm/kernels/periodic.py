"""Detection of text regions that repeat with a short period, such as padding and horizontal rules.

These regions can have a trigger at every byte, but the period bounds their number of distinct substrings. Only the
substrings starting in the first period need to be looked up, and their results apply to the rest of the region.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tracesift.llm.kernels.arrays import lengths_to_offsets, concat_ranges, span_mask

MAX_PERIOD = 16


class PeriodicBlocks:
    """The blocks of each text in which every `width`-byte substring equals the substring one period earlier.

    Blocks are aligned to the start of their text, so they do not depend on how texts are batched.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int):
        self._data = data
        self._offsets = offsets
        self._width = width
        self._size = 4 * (width + MAX_PERIOD)
        span_bytes = self._size + width - 1
        block_counts = np.maximum(np.diff(offsets) - width + 1, 0) // self._size
        starts = np.repeat(offsets[:-1], block_counts) + self._size * concat_ranges(
            np.zeros_like(block_counts), block_counts
        )
        self._starts_by_period: dict[int, np.ndarray] = {}
        for period in range(1, MAX_PERIOD + 1):
            candidates = starts
            for probe_offset in (0, span_bytes // 2, span_bytes - period - 1):
                candidates = candidates[
                    data[candidates + probe_offset]
                    == data[candidates + probe_offset + period]
                ]
            if len(candidates):
                blocks = sliding_window_view(data, span_bytes)[candidates]
                if len(
                    periodic_starts := candidates[
                        (blocks[:, period:] == blocks[:, :-period]).all(axis=1)
                    ]
                ):
                    self._starts_by_period[period] = periodic_starts
                    starts = np.setdiff1d(starts, periodic_starts, assume_unique=True)

    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the texts into segments, omitting each periodic block's substrings after its first period.

        Return the segments' bytes, their offsets, and each segment's start position in the original data.
        """
        if not self._starts_by_period:
            return self._data, self._offsets, self._offsets[:-1]
        blocks = self._starts_by_period.items()
        gap_starts = np.sort(
            np.concatenate(
                [starts + period + self._width - 1 for period, starts in blocks]
            )
        )
        gap_stops = np.sort(
            np.concatenate([starts + self._size for _, starts in blocks])
        )
        segment_starts = np.sort(np.append(self._offsets[:-1], gap_stops))
        segment_stops = np.sort(np.append(self._offsets[1:], gap_starts))
        return (
            self._data[~span_mask(gap_starts, gap_stops, len(self._data))],
            lengths_to_offsets(segment_stops - segment_starts),
            segment_starts,
        )

    def extend(self, flags: np.ndarray) -> None:
        """Tile the `flags` from each block's first period across the whole block, in place."""
        for period, starts in self._starts_by_period.items():
            blocks = sliding_window_view(flags, self._size, writeable=True)
            blocks[starts] = blocks[starts][:, np.arange(self._size) % period]
