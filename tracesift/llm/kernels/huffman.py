"""Canonical, length-limited Huffman codes over blocks that can be decoded independently."""

import numpy as np

from tracesift.llm.kernels.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    to_uint64_windows,
)

# Bounds the size of the decoding table, which has 2 ** (longest code length) entries.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return the optimal prefix code lengths for positive `counts`, limited to `max_length` bits.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). When counts tie, the later symbol never gets the
    longer code.
    """
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(counts) > 1 << max_length:
        raise ValueError(
            f"max_length must be at most {MAX_CODE_LENGTH}, and leave room for {len(counts)} codes"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    count_order = np.argsort(counts, kind="stable")
    leaves = counts[count_order]
    packages = counts[:0]
    levels = []
    for _ in range(max_length):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[count_order[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code. Codewords ascend from zero over `symbols` sorted by code length, then by value."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        symbols = symbols[order]
        lengths = lengths[order].astype(np.int64)
        self._longest = int(lengths.max(initial=1))
        spans = 1 << (self._longest - lengths)
        # Codes are stored left-aligned in 64-bit words.
        self._codes = np.zeros(symbols.max(initial=0) + 1, np.uint64)
        self._codes[symbols] = lengths_to_offsets(spans)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)
        self._lengths = np.zeros(len(self._codes), np.uint8)
        self._lengths[symbols] = lengths
        self._table = np.zeros(1 << self._longest, np.int32)
        self._table[: spans.sum()] = np.repeat(symbols, spans)

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode `symbols` MSB first. Return the payload and the checkpoints (each block's starting bit offset)."""
        symbols = symbols.astype(np.intp)
        codes = self._codes.take(symbols)
        offsets = lengths_to_offsets(self._lengths.take(symbols))
        shifts = (offsets[:-1] & 63).view(np.uint64)
        # A code starts in every word except possibly the last. Only a word's last code can overflow into the next word.
        word_bounds = find_run_offsets(offsets[:-1] >> 6)
        words = np.append(
            np.bitwise_or.reduceat(codes >> shifts, word_bounds[:-1]), np.uint64(0)
        )
        last_indices = word_bounds[1:] - 1
        words[1:] |= (
            codes[last_indices]
            << (np.uint64(63) - shifts[last_indices])
            << np.uint64(1)
        )
        return (
            words.astype(">u8").tobytes()[: (offsets[-1] + 7) // 8],
            offsets[:-1:block_size].copy(),
        )

    def decode(
        self, payload: np.ndarray, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of `block_size` symbols per checkpoint.

        Decoding is vectorized across blocks, with one table lookup per symbol. A partial last block is padded with
        arbitrary symbols.
        """
        words = to_uint64_windows(
            np.concatenate(
                [payload, np.zeros(block_size * self._longest // 8 + 1, np.uint8)]
            )
        )
        cursors = checkpoints.astype(np.int64)
        symbols = np.empty((block_size, len(cursors)), np.int32)
        symbols_per_word = 57 // self._longest
        lookup_shift = np.uint64(64 - self._longest)
        for step in range(block_size):
            if step % symbols_per_word == 0:
                bit_buffer = words[cursors >> 3] << (cursors & 7).view(np.uint64)
            symbols[step] = self._table.take(
                (bit_buffer >> lookup_shift).view(np.int64)
            )
            lengths = self._lengths.take(symbols[step])
            bit_buffer <<= lengths
            cursors += lengths
        return symbols.T
