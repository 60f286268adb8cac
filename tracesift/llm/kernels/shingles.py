"""Near-duplicate detection on sets of 5-word shingles. Near duplicates have a Jaccard similarity of at least 0.8."""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tracesift.llm.kernels.arrays import HASH_MULTIPLIER, lookup_sorted
from tracesift.llm.kernels.terms import normalize_separators

SHINGLE_WORDS = 5
MIN_SIMILARITY = Fraction(4, 5)

# Near duplicates collide in at least one MinHash LSH band, except for 1 in 38,000 pairs at the similarity threshold.
BANDS, BAND_HASHES = 20, 4
MINHASH_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(b"", seed) | 1 for seed in range(BANDS * BAND_HASHES)], np.uint64
)
SHINGLE_BATCH_SIZE = 4096


def iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A text with too few words is padded to a single shingle."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(normalize_separators(texts))
    )
    words = word_lists.flatten().dictionary_encode()
    lowercased = (
        pc.utf8_lower(words.dictionary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, lowercased), np.uint64)[
        words.indices.to_numpy()
    ]
    for start, stop in pairwise(word_lists.offsets.to_pylist()):
        hashes = np.append(
            word_hashes[start:stop],
            np.zeros(max(SHINGLE_WORDS - stop + start, 0), np.uint64),
        )
        shingles = np.zeros(len(hashes) - SHINGLE_WORDS + 1, np.uint64)
        for offset in range(SHINGLE_WORDS):
            shingles = (
                shingles * HASH_MULTIPLIER + hashes[offset : offset + len(shingles)]
            )
        shingles.sort()
        yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Return one LSH key per band of the set's MinHash signature."""
    batches = (
        shingles[start : start + SHINGLE_BATCH_SIZE]
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE)
    )
    signature = np.min(
        [(MINHASH_MULTIPLIERS[:, None] * batch).min(axis=1) for batch in batches],
        axis=0,
    )
    return signature.reshape(BANDS, BAND_HASHES).sum(axis=1).view(np.int64)


def are_near_copies(one: np.ndarray, other: np.ndarray) -> bool:
    intersection_size = int(np.count_nonzero(lookup_sorted(one, other) >= 0))
    return intersection_size >= MIN_SIMILARITY * (
        len(one) + len(other) - intersection_size
    )


def flag_near_duplicates(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Flag each set that is a near duplicate of an earlier, unflagged set.

    Uses prefix filtering: in a near-duplicate pair, the rarest ninth of the smaller set's shingles overlaps the rarest
    fifth of the other's (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Common
    boilerplate therefore does not generate candidate pairs.
    """
    unique_shingles, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_counts=True
    )
    is_duplicate = np.zeros(len(shingle_sets), bool)
    short_index = defaultdict(list)
    long_index = defaultdict(list)
    min_overlaps = 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY), MIN_SIMILARITY
    for row, shingles in enumerate(shingle_sets):
        freqs = doc_freqs[np.searchsorted(unique_shingles, shingles)]
        rarest_first, num_singletons = shingles[
            np.argsort(freqs, kind="stable")
        ], np.count_nonzero(freqs == 1)
        short_prefix, long_prefix = (
            rarest_first[
                num_singletons : len(shingles) - ceil(overlap * len(shingles)) + 1
            ].tolist()
            for overlap in min_overlaps
        )
        probes = (short_index, long_prefix), (long_index, short_prefix)
        candidates = {
            candidate
            for index, keys in probes
            for key in keys
            for candidate in index.get(key, ())
        }
        is_duplicate[row] = any(
            are_near_copies(shingles, shingle_sets[candidate])
            for candidate in candidates
        )
        if not is_duplicate[row]:
            for index, keys in (short_index, short_prefix), (long_index, long_prefix):
                for key in keys:
                    index[key].append(row)
    return is_duplicate
