"""Byte-pair encoding (BPE): repeatedly merge the lowest-ranked adjacent pair that forms a token, leftmost first."""

import heapq
from array import array
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tracesift.llm.kernels.arrays import to_binary_array, byte_view, lengths_to_offsets

NO_TOKEN = np.iinfo(np.int32).max

# Longer words are merged one at a time with a heap, since a pass per merge would take quadratic time.
LONG_WORD_BYTES = 64


class BytePairEncoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._token_ids = np.fromiter(ranks.values(), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pairs), dtype=np.int64)
        self._pair_ids = np.array([*pairs.values(), NO_TOKEN], np.int32)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as packed int32 bytes. Words already in the vocabulary skip merging."""
        words = words.cast(pa.binary())
        data, offsets = byte_view(words)
        vocab_indices = pc.fill_null(pc.index_in(words, self._tokens), -1).to_numpy()
        lengths = np.where(vocab_indices < 0, np.diff(offsets), -1)
        results = [
            (
                np.flatnonzero(vocab_indices >= 0),
                self._token_ids[vocab_indices[vocab_indices >= 0], None],
            )
        ]
        for row in np.flatnonzero((lengths > LONG_WORD_BYTES) | (lengths == 0)):
            results.append(
                ([row], np.array([self._merge_long(words[row].as_py())], np.int32))
            )
        results += self._merge_short(data, offsets, lengths)

        counts = np.concatenate([np.full(len(ids), ids.shape[1]) for _, ids in results])
        encoded = to_binary_array(
            np.concatenate([ids.ravel() for _, ids in results]),
            lengths_to_offsets(counts),
        )
        return encoded.take(np.argsort(np.concatenate([rows for rows, _ in results])))

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._pair_ids[self._pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def _merge_short(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> list[tuple]:
        """Encode short words in one matrix per token count. Each merge moves a word to the next narrower matrix."""
        results = []
        max_len = int(lengths[lengths <= LONG_WORD_BYTES].max(initial=1))
        rows = np.zeros(0, int)
        parts = np.zeros((0, max_len), np.int32)
        ranks = np.zeros((0, max_len - 1), np.int32)
        for width in range(max_len, 1, -1):
            new_rows = np.flatnonzero(lengths == width)
            byte_ids = self._byte_ids[data[offsets[new_rows, None] + np.arange(width)]]
            rows = np.concatenate([rows, new_rows])
            parts = np.concatenate([parts, byte_ids])
            ranks = np.concatenate(
                [ranks, self._joined(byte_ids[:, :-1], byte_ids[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            token = ranks[np.arange(len(rows)), merge_pos]
            can_merge = token != NO_TOKEN
            results.append((rows[~can_merge], parts[~can_merge]))
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            token = token[can_merge]
            keep_mask = np.arange(width) != merge_pos[:, None]
            parts = parts[can_merge][keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[can_merge][keep_mask[:, :-1]].reshape(len(rows), width - 2)
            parts[np.arange(len(rows)), merge_pos] = token
            for column in (merge_pos - 1, merge_pos):
                in_bounds = np.flatnonzero((column >= 0) & (column < width - 2))
                left = column[in_bounds]
                ranks[in_bounds, left] = self._joined(
                    parts[in_bounds, left], parts[in_bounds, left + 1]
                )
        return [*results, (rows, parts)]

    def _merge_long(self, word: bytes) -> list[int]:
        """Encode one word using a min-heap of candidate merges.

        Each entry packs the rank (high bits) and start offset into one integer, so multi-megabyte words fit in memory.
        """
        size = len(word)
        stops = array("i", range(1, size + 1))
        previous = array("i", range(-1, size))
        ranks, heap = array("i", [NO_TOKEN]) * size, []

        def push_candidate(start: int) -> None:
            middle = stops[start]
            ranks[start] = rank = (
                self._ranks.get(word[start : stops[middle]], NO_TOKEN)
                if middle < size
                else NO_TOKEN
            )
            if rank != NO_TOKEN:
                heapq.heappush(heap, rank << 32 | start)

        for start in range(size):
            push_candidate(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[start] == rank:
                middle = stops[start]
                stop = stops[middle]
                stops[start], stops[middle], ranks[middle], previous[stop] = (
                    stop,
                    0,
                    NO_TOKEN,
                    start,
                )
                push_candidate(start)
                if start:
                    push_candidate(previous[start])
        return [
            self._ranks[word[start:stop]] for start, stop in enumerate(stops) if stop
        ]
