"""Near-duplicate detection with SimHash, using deletion-variant signatures to generate candidates.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs by at
most one bit, so it matches either exactly or with one bit masked as a wildcard. Fingerprints are joined on these
signatures and the candidate pairs are then verified. Identical fingerprints are deduplicated, each bucket emits only
the spanning edges of its components, and oversized buckets are split recursively on their remaining bits. This
preserves connectivity while bounding the size of the buckets that a task processes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tracesift.llm.components import EDGES_SCHEMA, component_roots, to_star_edges
from tracesift.llm.kernels.arrays import (
    list_view,
    offsets_to_parent_indices,
    concat_ranges,
    slice_by_weight,
)
from tracesift.llm.tasks import measured, with_fields
from tracesift.operators.lookups import Lookup
from tracesift.session import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 4096
MAX_COMPARISONS_PER_CHUNK = 1 << 20


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a `fingerprint` column with the 64-bit SimHash of `text`: the bits set in over half of its shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count once per occurrence. A text shorter
    than `shingle_words` forms a single shingle. Null texts and texts without words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        packed = b"".join(
            _compute_simhash(text or b"", shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return [np.frombuffer(packed, np.int64)]

    return with_fields(docs, "fingerprint long", compute_fingerprints, "text")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`; texts without words get no special
    treatment. Duplicate rows are preserved. Null ids sort last, so `component_id` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "member.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `near_duplicate_groups` component: the one with the smallest `doc_id`, with all its columns."""
    representatives = _with_representatives(docs, shingle_words, max_distance).where(
        "member <=> leader"
    )
    copy_counts = measured(
        representatives.groupBy("member").agg(count("*").alias("copies"))
    )
    deduplicated = docs.select(
        _member_key().alias("member"), struct("*").alias("doc")
    ).join(copy_counts, "member")
    if not copy_counts.where("copies > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(["member"])
    return deduplicated.select("doc.*")


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return (`high`, `low`) edges between distinct `fingerprint` values.

    The edges yield the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    num_segments = max_distance // 2 + 1
    members = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS open_bits"
    )
    remaining_bits, finalized = BITS, []
    while True:
        bucketed = _expand_to_buckets(members, remaining_bits, num_segments)
        bucket_stats = bucketed.groupBy("bucket").agg(
            count("*").alias("size"), bit_or("sides").alias("sides")
        )
        candidate_buckets = measured(
            bucket_stats.where("size > 1 AND sides = 3").drop("sides")
        )
        members = materialize(bucketed.drop("sides").join(candidate_buckets, "bucket"))
        remaining_bits -= remaining_bits // num_segments
        # A bucket with too few bits left to split again can only hold a small number of distinct fingerprints.
        is_oversized = (col("size") > bucket_size) & lit(
            remaining_bits >= 2 * num_segments
        )
        finalized.append(members.where(~is_oversized))
        if candidate_buckets.where(is_oversized).count() == 0:
            break
        members = members.where(is_oversized)
    buckets = (
        reduce(DataFrame.union, finalized)
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
    )
    return buckets.select("members").mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance), EDGES_SCHEMA
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[start : start + (1 << 15)].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _member_key() -> Column:
    """Build a row key from `doc_id` and a hash of `text`, which sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("version")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (`member`), its `fingerprint` and the smallest key in its component (`leader`)."""
    members = docs.select(_member_key().alias("member"), "text")
    members = materialize(with_fingerprints(members, shingle_words).drop("text"))
    by_fingerprint = members.groupBy("fingerprint")
    fingerprints = materialize(
        by_fingerprint.agg(F.min("member").alias("first"), count("*").alias("rows"))
    )
    roots = component_roots(
        build_spanning_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = expr("stack(2, fingerprint, root, root, root) AS (fingerprint, root)")
    components = materialize(
        fingerprints.join(roots.select(with_roots).distinct(), "fingerprint", "left")
        .where("root IS NOT NULL OR rows > 1")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    representatives = Lookup(
        components.groupBy("root").agg(F.min("first").alias("leader")), ["root"]
    ).join(components)
    joined = Lookup(
        representatives.select("fingerprint", "leader"), ["fingerprint"]
    ).join(members, "left")
    return joined.withColumn("leader", coalesce("leader", "member"))


def _expand_to_buckets(
    members: DataFrame, remaining_bits: int, num_segments: int
) -> DataFrame:
    """Explode each member into one `bucket` per segment of its remaining bits, plus one per wildcard position.

    `sides` is a bitmask: 1 if the wildcard masks a 0, 2 if it masks a 1, and 3 if there is no wildcard. A wildcard
    bucket whose members all have the same masked bit is redundant with the exact-match bucket, and can be detected
    because the bitwise OR of its `sides` is not 3.
    """
    variants = []
    for start, stop in pairwise(
        remaining_bits * i // num_segments for i in range(num_segments + 1)
    ):
        lower_mask, segment_mask = (1 << start) - 1, (1 << stop) - (1 << start)
        for wildcard in [0, *(1 << bit for bit in range(start, stop))]:
            masks = ", ".join(
                f"{_to_signed_int64(mask)}L"
                for mask in (segment_mask & ~wildcard, wildcard, lower_mask)
            )
            variants.append(f"struct({masks}, {stop - start})")
    variants_expr = (
        f"inline(array({', '.join(variants)})) AS (fixed, wildcard, below, width)"
    )
    return members.selectExpr(
        "fingerprint", "bucket", "open_bits", variants_expr
    ).selectExpr(
        "fingerprint",
        "xxhash64(bucket, fixed, wildcard, open_bits & fixed) AS bucket",
        "(open_bits & below) | (shiftrightunsigned(open_bits, width) & ~below) AS open_bits",
        "CASE WHEN wildcard = 0 THEN 3 WHEN (open_bits & wildcard) = 0 THEN 1 ELSE 2 END AS sides",
    )


def _to_signed_int64(value: int) -> int:
    return value - (value >> (BITS - 1) << BITS)


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = list_view(batch["members"])
        indices = np.arange(len(members))
        pair_counts = offsets[1:][offsets_to_parent_indices(offsets)] - indices - 1
        high = low = np.zeros(0, np.int64)
        for chunk in slice_by_weight(pair_counts, MAX_COMPARISONS_PER_CHUNK):
            left = np.repeat(members[chunk], pair_counts[chunk])
            right = members[concat_ranges(indices[chunk] + 1, pair_counts[chunk])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            high, low = to_star_edges(
                np.concatenate([high, left[is_match]]),
                np.concatenate([low, right[is_match]]),
            )
        yield pa.record_batch([high, low], ["high", "low"])
