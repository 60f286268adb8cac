"""Prefix-free parsing, and suffix sorting based on the resulting dictionary and parse.

See Boucher et al., "Prefix-free parsing for building big BWTs" (2019). Suffixes are sorted only up to the match
length. This is enough to find repeats, and allows each trigger's suffixes to be sorted independently.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tracesift.llm.kernels.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

HASH_BASE = 0x9E3779B1

# Texts are parsed in blocks small enough to pack a hash (high bits) and a position (low bits) into a uint32.
POSITION_BITS = 17


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2 ** 32, of each sliding window of `width` bytes."""
    byte_hashes = (data + np.uint32(1)) * np.uint32(HASH_BASE)
    hashes, window_size = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-window_size] * np.uint32(pow(HASH_BASE, window_size, 1 << 32))
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint32(HASH_BASE) + byte_hashes[window_size:]
            window_size += 1
    return hashes


def string_hashes(words: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the `width` bytes at each position. `words` is the text in `to_uint64_windows` format."""
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, width, 8):
        hashes ^= words[positions + offset] >> np.uint64(8 * max(offset + 8 - width, 0))
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes * HASH_MULTIPLIER


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows of `columns`. Return a representative index per distinct row, and each row's code."""
    encoded = _to_fixed_size_binary(*columns).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return unique_indices, codes


def _to_fixed_size_binary(*columns: np.ndarray) -> pa.Array:
    matrix = np.hstack(
        [
            np.ascontiguousarray(np.column_stack([column])).view(np.uint8)
            for column in columns
        ]
    )
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )


def _ranks(*columns: np.ndarray) -> np.ndarray:
    return (
        pc.rank(_to_fixed_size_binary(*columns), tiebreaker="dense")
        .to_numpy()
        .view(np.int64)
    )


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits texts into phrases at content-defined triggers.

    A *trigger* is a window of `trigger_bytes` whose rolling hash falls in the lowest 1 / `modulus` of the hash range.
    Each phrase ends with a trigger, and a suffix belongs to the phrase of its first trigger. If its first `match_bytes`
    contain no trigger, the window with the minimum hash among them is used instead. This bounds the phrase length, and
    suffixes that share their first `match_bytes` always have the same trigger at the same offset.

    A phrase's *context* is a row of bytes centered on the trigger, with the phrase on the left and as much of the
    following phrases as a match can cover on the right. The phrase's suffixes start in `suffix_counts` consecutive
    columns, beginning at `first_columns`.
    """

    match_bytes: int = 50
    trigger_bytes: int = 24
    modulus: int = 16

    def __post_init__(self):
        if not (0 < self.trigger_bytes < self.match_bytes <= 1024 and self.modulus > 1):
            raise ValueError(
                "A trigger must be shorter than a match of at most 1,024 bytes, and the modulus above 1"
            )

    @property
    def reach(self) -> int:
        return self.match_bytes - self.trigger_bytes

    @property
    def context_bytes(self) -> int:
        return self.match_bytes + self.reach

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each phrase's text index, trigger position in `data`, and start and count of full-length suffixes."""
        step = (1 << POSITION_BITS) - self.match_bytes
        blocks = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(data) - self.match_bytes + 1, step):
            blocks.append(
                start
                + self._parse_block(data[start : start + step + self.match_bytes - 1])
            )
        starts, triggers = np.hstack(blocks)
        run_starts = find_run_offsets(triggers)[:-1]
        starts = starts[run_starts]
        triggers = triggers[run_starts]

        rows = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(triggers, offsets))
        )
        stops = np.minimum(
            np.append(starts, len(data))[1:], offsets[rows + 1] - self.match_bytes + 1
        )
        starts = np.maximum(starts, offsets[rows])
        nonempty = np.flatnonzero(starts < stops)
        return (
            rows[nonempty],
            triggers[nonempty],
            starts[nonempty],
            (stops - starts)[nonempty],
        )

    def _parse_block(self, data: np.ndarray) -> np.ndarray:
        hashes = rolling_hashes(data, self.trigger_bytes)
        hashes *= hashes >= (1 << 32) // self.modulus
        position_mask = np.uint32((1 << POSITION_BITS) - 1)
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint32)
        window_size = 1
        while window_size <= self.reach:
            shift = min(window_size, self.reach + 1 - window_size)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            window_size = window_size + shift
        starts = find_run_offsets(minimizers)[:-1]
        return np.stack([starts, minimizers[starts] & position_mask])

    def contexts(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        first_columns: np.ndarray,
        suffix_counts: np.ndarray,
    ) -> np.ndarray:
        """Return the contexts of the phrases at `starts`, zeroing bytes that none of a phrase's suffixes cover."""
        padded = np.pad(data, (self.reach, self.context_bytes))
        prefix_masks = np.tri(self.context_bytes + 1, self.context_bytes, -1, np.uint8)
        coverage_mask = prefix_masks.take(
            first_columns + suffix_counts + (self.match_bytes - 1), axis=0
        ) - prefix_masks.take(first_columns, axis=0)
        return (
            sliding_window_view(padded, self.context_bytes)[
                starts - first_columns + self.reach
            ]
            * coverage_mask
        )

    def suffix_order(
        self, contexts: np.ndarray, first_columns: np.ndarray, suffix_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array for all contexts, and the offsets of its runs that share a `match_bytes` prefix.

        Suffixes are numbered consecutively by context. The primary sort key is the rank of the phrase's remainder among
        the dictionary suffixes. Ties are broken by the rank of the parse suffix that follows the phrase.
        """
        context_ids = np.repeat(np.arange(len(contexts)), suffix_counts)
        columns = concat_ranges(first_columns, suffix_counts)
        right_contexts = contexts[:, self.reach :]
        dictionary_ranks = self._dictionary_ranks(
            contexts[:, : self.match_bytes], first_columns, suffix_counts
        )
        order = np.argsort(
            dictionary_ranks * (len(contexts) + 1) + _ranks(right_contexts)[context_ids]
        )

        context_ids = context_ids[order]
        columns = columns[order]
        dictionary_ranks = dictionary_ranks[order]
        ties = np.flatnonzero(dictionary_ranks[1:] == dictionary_ranks[:-1])
        mismatches = (
            right_contexts[context_ids[ties]] != right_contexts[context_ids[ties + 1]]
        )
        lcp_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), self.match_bytes
        )
        is_run_start = np.ones(len(order) + 1, bool)
        is_run_start[ties + 1] = lcp_lengths < self.trigger_bytes + columns[ties]
        return order, np.flatnonzero(is_run_start)

    def _dictionary_ranks(
        self, phrases: np.ndarray, first_columns: np.ndarray, suffix_counts: np.ndarray
    ) -> np.ndarray:
        """Rank the suffixes of the distinct phrases, then map the ranks back to every occurrence."""
        unique_indices, phrase_ids = factorize_rows(
            phrases, first_columns, suffix_counts
        )
        dictionary = np.pad(phrases[unique_indices], ((0, 0), (0, self.reach)))
        rows = np.repeat(np.arange(len(unique_indices)), suffix_counts[unique_indices])
        columns = concat_ranges(
            first_columns[unique_indices], suffix_counts[unique_indices]
        )
        suffixes = sliding_window_view(dictionary, self.match_bytes, axis=1)[
            rows, columns
        ]
        ranks = _ranks(suffixes, (self.match_bytes - columns).astype(">u2"))
        return ranks[
            concat_ranges(
                lengths_to_offsets(suffix_counts[unique_indices])[phrase_ids],
                suffix_counts,
            )
        ]
