"""A size-bounded cache of token IDs by word, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracesift.llm.kernels.arrays import byte_view, lengths_to_offsets


class WordCache:
    """Encodes word lists and caches the results. `encode_fn` maps distinct words to the raw bytes of their token IDs.

    When the cache exceeds `capacity_bytes`, the least frequently used half is evicted. Usage is counted once per batch.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.Array], capacity_bytes: int = 48 << 20
    ):
        self._encode = encode_fn
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, word_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ID bytes of all words, and the byte offsets of the lists."""
        words = word_lists.flatten().dictionary_encode()
        data, offsets = byte_view(self._ids_of(words.dictionary).take(words.indices))
        return (
            data,
            offsets[
                lengths_to_offsets(
                    pc.fill_null(word_lists.value_lengths(), 0).to_numpy()
                )
            ],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        self._make_room()
        word_indices = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
        return self._ids.take(cache_indices)

    def _make_room(self) -> None:
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._capacity_bytes
        ):
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._ids, self._uses = (
                self._words.take(most_used),
                self._ids.take(most_used),
                self._uses[most_used],
            )
