"""Naive reference implementations of TF-IDF vectors and distances that share no code with the library."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

NUM_BUCKETS = 10_000
_UINT32_MASK = 0xFFFFFFFF


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def split_consumed_and_pending(
    data_dir: str, detector: str
) -> tuple[list[dict], list[dict]]:
    """Split the signature rows into those `detector` has consumed and those still pending."""
    consumed_batch_ids = {
        entry["batch_id"]
        for entry in read_rows(data_dir, "detector_ledger")
        if entry["detector"] == detector
    }
    rows = read_rows(data_dir, "signature_rows")
    return [row for row in rows if row["batch_id"] in consumed_batch_ids], [
        row for row in rows if row["batch_id"] not in consumed_batch_ids
    ]


def _rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> (32 - bits)) & _UINT32_MASK


@cache
def bucket(token: str) -> int:
    """Return the token's hash bucket: signed MurmurHash3 x86-32 with seed 42, modulo the number of buckets."""
    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            _rotate_left(
                int.from_bytes(block, "little") * 0xCC9E2D51 & _UINT32_MASK, 15
            )
            * 0x1B873593
            & _UINT32_MASK
        )
        if len(block) == 4:
            state = (_rotate_left(state, 13) * 5 + 0xE6546B64) & _UINT32_MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _UINT32_MASK
    return (state - (state >> 31 << 32)) % NUM_BUCKETS


def tokens(row: Mapping) -> list[str] | None:
    parts = [row["message"], row["stack_trace_01"], row["stack_trace_02"]]
    if None in parts:
        return None
    words = (
        " ".join(parts).lower().translate(dict.fromkeys(b".\t\n\v\f\r", " ")).split(" ")
    )
    while words and not words[-1]:
        words.pop()
    return words


def build_alert_text(row: Mapping) -> str | None:
    columns = (
        "date_time",
        "log_level",
        "multi_thread_id",
        "message",
        "stack_trace_01",
        "stack_trace_02",
    )
    parts = [row[column] for column in columns]
    return None if None in parts else " ".join(parts)


def vectors(
    rows: Sequence[Mapping], fitted_to: Sequence[Mapping] | None = None
) -> dict[int, np.ndarray]:
    """Return dense TF-IDF vectors keyed by `row_id`, skipping rows with a null text field."""
    corpus = [
        words
        for words in map(tokens, rows if fitted_to is None else fitted_to)
        if words is not None
    ]
    doc_freq = Counter(
        bucket_no for words in corpus for bucket_no in set(map(bucket, words))
    )
    idf = np.log(
        (len(corpus) + 1)
        / (np.array([doc_freq[bucket_no] for bucket_no in range(NUM_BUCKETS)]) + 1)
    )
    return {
        row["row_id"]: np.bincount(
            np.int64([bucket(word) for word in words]), minlength=NUM_BUCKETS
        )
        * idf
        for row in rows
        if (words := tokens(row)) is not None
    }


def to_dense_centroids(entries: Iterable[Mapping]) -> dict[int, np.ndarray]:
    centroids = {}
    for entry in entries:
        centroids.setdefault(entry["cluster_id"], np.zeros(NUM_BUCKETS))[
            entry["bucket_no"]
        ] = entry["weight"]
    return centroids


def square_distance(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.square(left - right).sum())


def nearest(
    vector: np.ndarray, centroids: Mapping[int, np.ndarray]
) -> tuple[int, float]:
    distance, cluster = min(
        (round(square_distance(vector, centroid), 6), cluster)
        for cluster, centroid in centroids.items()
    )
    return cluster, distance


def pairwise_squared_distances(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    left, right = np.array(left), np.array(right)
    return np.maximum(
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1),
        0,
    )


def count_distinct(points: Iterable[np.ndarray]) -> int:
    return len({point.round(9).tobytes() for point in points})


def run_lloyd_kmeans(
    points: Sequence[np.ndarray],
    centroids: dict[int, np.ndarray],
    max_iterations: int = 20,
) -> tuple[Counter, int]:
    """Update `centroids` in place until none shifts by more than 0.0001; return cluster sizes and the iteration count."""
    for iteration in range(1, max_iterations + 1):
        labels = [nearest(point, centroids)[0] for point in points]
        means = {
            c: np.mean([p for p, label in zip(points, labels) if label == c], axis=0)
            for c in set(labels)
        }
        max_shift = max(
            np.linalg.norm(means[cluster] - centroids[cluster]) for cluster in means
        )
        centroids.update(means)
        if max_shift <= 1e-4:
            break
    return Counter(labels), iteration


def compute_streaming_kmeans_scores(data_dir: str) -> list[tuple]:
    """Return each row's id, cluster and squared distance, updating centroids to their running mean after each hour."""
    rows = read_rows(data_dir, "signature_rows")
    points, centroids = vectors(rows), to_dense_centroids(
        read_rows(data_dir, "preset_centres")
    )
    members_by_cluster = {
        cluster: [centroid] for cluster, centroid in centroids.items()
    }
    scores = []
    for hour in sorted({row["date_time"][:13] for row in rows}):
        for row_id in (
            row["row_id"]
            for row in rows
            if row["date_time"][:13] == hour and row["row_id"] in points
        ):
            scores.append((row_id, *nearest(points[row_id], centroids)))
            members_by_cluster[scores[-1][1]].append(points[row_id])
        centroids = {
            cluster: np.mean(members, axis=0)
            for cluster, members in members_by_cluster.items()
        }
    return scores
