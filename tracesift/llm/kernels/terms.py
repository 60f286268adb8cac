"""Tokenization into lowercase words, term counting and TF-IDF weighting."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tracesift.llm.kernels.arrays import (
    to_binary_array,
    byte_view,
    offsets_to_parent_indices,
    lookup_sorted,
    find_run_offsets,
)

# Maps every non-alphanumeric ASCII byte to a space.
ASCII_SEPARATOR_TABLE = bytes(
    value if value > 127 or chr(value).isalnum() else ord(" ") for value in range(256)
)
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
WORD_BATCH_SIZE = 1 << 16


class HashedVocabulary:
    """A vocabulary indexed by 64-bit word hashes, so that lookups avoid a full scan."""

    def __init__(self, words: pa.Array):
        hashes = _hashes(words)
        self._numbers = np.append(np.argsort(hashes), len(words)).astype(np.int32)
        self._hashes = np.sort(hashes)

    def __len__(self) -> int:
        return len(self._hashes)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's term ID, or `len(self)` for out-of-vocabulary words."""
        return self._numbers[lookup_sorted(self._hashes, _hashes(words))]


Vocabulary = pa.Array | HashedVocabulary


def _hashes(words: pa.Array) -> np.ndarray:
    batches = (
        words[start : start + WORD_BATCH_SIZE].cast(pa.binary())
        for start in range(0, len(words), WORD_BATCH_SIZE)
    )
    word_bytes = chain.from_iterable(
        batch.to_numpy(zero_copy_only=False) for batch in batches
    )
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def _numbers(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    if isinstance(vocabulary, pa.Array):
        return pc.fill_null(pc.index_in(words, vocabulary), len(vocabulary))
    return pa.array(vocabulary.numbers(words))


def normalize_separators(texts: pa.Array) -> pa.Array:
    """Replace every non-word character with a space."""
    data, offsets = byte_view(
        pc.replace_substring_regex(texts, NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    return to_binary_array(
        np.frombuffer(data.tobytes().translate(ASCII_SEPARATOR_TABLE), np.uint8),
        offsets,
    ).view(pa.string())


def count_terms(
    texts: pa.Array, vocabulary: Vocabulary | None = None
) -> tuple[pa.Array, np.ndarray, ...]:
    """Return the vocabulary and parallel arrays of row indices, term IDs and counts, sorted by row and term.

    The vocabulary defaults to all words in `texts`. Out-of-vocabulary words share the extra term ID `len(vocabulary)`.
    """
    word_lists = pc.ascii_split_whitespace(normalize_separators(texts))
    words = word_lists.flatten().dictionary_encode()

    lowercased = pc.utf8_lower(words.dictionary)
    is_word = pc.not_equal(words.dictionary, "")
    vocabulary = (
        pc.unique(lowercased.filter(is_word)) if vocabulary is None else vocabulary
    )
    term_ids = pc.if_else(is_word, _numbers(lowercased, vocabulary), -1)
    term_ids = term_ids.take(words.indices).to_numpy()
    pairs = np.sort(
        (offsets_to_parent_indices(word_lists.offsets.to_numpy()) << 32 | term_ids)[
            term_ids >= 0
        ]
    )
    run_offsets = find_run_offsets(pairs)
    return (
        vocabulary,
        pairs[run_offsets[:-1]] >> 32,
        pairs[run_offsets[:-1]].astype(np.int32),
        np.diff(run_offsets),
    )


def count_known_terms(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, term IDs and counts for the texts that contain at least one word in `vocabulary`."""
    _, rows, term_ids, counts = count_terms(texts, vocabulary)
    has_known_term = np.isin(rows, rows[term_ids < len(vocabulary)])
    return rows[has_known_term], term_ids[has_known_term], counts[has_known_term]


def compute_normalized_tfidf(
    rows: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return TF-IDF weights with sublinear term frequency, L2-normalized per row."""
    weights = (1 + np.log(counts)) * idf[term_ids]
    return weights / np.sqrt(np.bincount(rows, weights * weights))[rows]
