"""Approximate nearest neighbour search from query vectors to known vectors, in time linear in both sets.

Vectors are sorted by weighted MinHash, which places similar ones close together, and each query is compared with the
known vectors around it. This avoids hash buckets, which could become skewed. The search is then repeated with new
hashes and a growing window, only for queries whose match improved significantly in the previous attempt.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from tracesift.defaults import DECIMALS
from tracesift.functions.keys import fingerprint, hash_fraction
from tracesift.functions.sparse import SparseVectors, nearest
from tracesift.operators.features import square_norm
from tracesift.operators.lookups import Lookup
from tracesift.session import materialize_with_metric

NEIGHBOUR_SCHEMA = "vector_id bigint, known_id bigint, distance double"
SCAN_COLUMNS = ("vector_id", "known", "buckets", "weights")
# Number of MinHash values per sort key, and number of query vectors that share one range of known vectors.
KEY_LENGTH = 6
CHUNK_VECTORS = 128
# Scan window size as a multiple of the search radius (`reach`), so that few vectors lie near a window boundary.
WINDOW_REACH_FACTOR = 32
VECTORS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Each attempt uses `orderings` sort orders and scans `reach` known vectors on either side.

    A query converges when an attempt fails to reduce its squared distance by a factor of `gain`. From the third
    attempt on, the search radius doubles each time.
    """

    gain: float = 1.1
    orderings: int = 4
    reach: int = 256


def find_nearest_known(
    df: DataFrame, id_col: str, is_known: Column, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the approximate nearest `known_id`, and the exact `square_distance` to it, for each row that isn't known.

    A row with the same vector as a known row always gets distance 0. The result is empty if there are no known rows.
    """
    df = df.withColumns({"known": is_known, "key": fingerprint(["buckets", "weights"])})
    # Deduplicate vectors, preferring a known row's id, so duplicates are searched once and exact matches are skipped.
    deduplicated = df.groupBy("key", "buckets", "weights").agg(
        coalesce(F.min(when(col("known"), col(id_col))), F.min(id_col)).alias(
            "vector_id"
        ),
        bool_or("known").alias("known"),
        F.min(hash_fraction(id_col)).alias("draw"),
    )
    vectors, (num_vectors, num_known) = materialize_with_metric(
        deduplicated, array(count("*"), count_if("known"))
    )
    matches = vectors.where("known").selectExpr(
        "vector_id", "vector_id AS known_id", "0D AS distance"
    )
    if 0 < num_known < num_vectors:
        matches = matches.unionByName(_search(vectors, num_vectors, config))
    square_distance = F.round("distance", DECIMALS).alias("square_distance")
    matches_by_key = vectors.join(matches, "vector_id").select(
        "key", "known_id", square_distance
    )
    return (
        Lookup(matches_by_key, ["key"])
        .join(df.where("NOT known").select(id_col, "key"))
        .drop("key")
    )


def _search(vectors: DataFrame, num_vectors: int, config: SearchConfig) -> DataFrame:
    # A query that overlaps no known vector is nearest to the one with the smallest norm, so it is always a candidate.
    min_norm_vector = (
        vectors.where("known")
        .orderBy(square_norm(), "vector_id")
        .limit(1)
        .select(*SCAN_COLUMNS)
        .toArrow()
    )
    active_vectors = vectors
    matches = None
    attempt = 0
    num_unconverged = num_vectors
    while num_unconverged:
        orderings = range(attempt * config.orderings, (attempt + 1) * config.orderings)
        candidates = _scan_neighbours(
            active_vectors,
            num_vectors,
            orderings,
            config.reach << max(attempt - 1, 0),
            min_norm_vector,
        )
        candidates = candidates.withColumn("before", lit(float("inf")))
        if matches is not None:
            candidates = candidates.union(
                matches.select("vector_id", "known_id", "distance", "distance")
            )
        best = candidates.groupBy("vector_id").agg(
            F.min(struct("distance", "known_id")).alias("best"),
            F.min("before").alias("before"),
        )
        flagged = best.selectExpr(
            "vector_id",
            "best.*",
            f"best.distance * {config.gain} < before AS unsettled",
        )
        matches, num_unconverged = materialize_with_metric(
            flagged, count_if("unsettled")
        )
        unconverged = vectors.join(matches.where("unsettled"), "vector_id", "left_semi")
        active_vectors = vectors.where("known").unionByName(unconverged)
        attempt = attempt + 1
    return matches.drop("unsettled")


def _compare(queries: pa.Table, known: pa.Table) -> pa.RecordBatch:
    nearest_indices, distances, _ = nearest(
        *(
            SparseVectors.from_arrow(table["buckets"], table["weights"])
            for table in (queries, known)
        )
    )
    columns = [
        queries["vector_id"].to_numpy(),
        known["vector_id"].to_numpy()[nearest_indices],
        distances,
    ]
    return pa.record_batch(columns, ["vector_id", "known_id", "distance"])


def _sort_keys(orderings: range) -> Column:
    """Return a vector's sort key for each of `orderings`: its MinHash values encoded as bytes."""

    @arrow_udf("array<binary>")
    def sort_keys(buckets: pa.Array, weights: pa.Array) -> pa.Array:
        vectors = SparseVectors.from_arrow(buckets, weights)
        hashes = np.stack(
            [vectors.min_hashes(ordering, KEY_LENGTH) for ordering in orderings], axis=1
        )
        return pa.array(
            hashes.view(f"V{hashes.itemsize * KEY_LENGTH}")[..., 0].tolist(),
            pa.list_(pa.binary()),
        )

    return sort_keys("buckets", "weights")


def _scan_neighbours(
    vectors: DataFrame,
    num_vectors: int,
    orderings: range,
    radius: int,
    min_norm_vector: pa.Table,
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window in _iter_overlapping_windows(
            batches, WINDOW_REACH_FACTOR * radius, 2 * radius
        ):
            is_known = window["known"].to_numpy()
            known_indices = np.flatnonzero(is_known)
            query_indices = np.flatnonzero(~is_known)
            for start in range(0, len(query_indices), CHUNK_VECTORS):
                chunk = query_indices[start : start + CHUNK_VECTORS]
                first, last = np.searchsorted(known_indices, chunk[[0, -1]])
                candidates = window.take(
                    known_indices[max(first - radius, 0) : last + radius]
                )
                yield _compare(
                    window.take(chunk),
                    pa.concat_tables(
                        [candidates, min_norm_vector.cast(candidates.schema)]
                    ),
                )

    num_rows = num_vectors * len(orderings)
    target_partitions = max(
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        num_rows // VECTORS_PER_TASK,
    )
    sort_cols = ["ordering", "sort_key", "draw"]
    return (
        vectors.select(
            "*", posexplode(_sort_keys(orderings)).alias("ordering", "sort_key")
        )
        .repartitionByRange(
            min(target_partitions, num_rows // (WINDOW_REACH_FACTOR * radius) + 1),
            *sort_cols,
        )
        .sortWithinPartitions(*sort_cols)
        .select(*SCAN_COLUMNS)
        .mapInArrow(scan_partition, NEIGHBOUR_SCHEMA)
    )


def _iter_overlapping_windows(
    batches: Iterator[pa.RecordBatch], min_rows: int, overlap: int
) -> Iterator[pa.Table]:
    """Yield a partition's rows in overlapping windows that span batches. All but the last have at least `min_rows`."""
    buffer, num_rows = [], 0
    for batch in batches:
        if num_rows >= min_rows:
            window = pa.Table.from_batches(buffer).combine_chunks()
            yield window
            buffer = window.slice(num_rows - overlap).to_batches()
            num_rows = overlap
        buffer.append(batch)
        num_rows += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
