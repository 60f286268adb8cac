"""Naive reference implementations of the operators."""

import re
from collections.abc import Iterable

from xxhash import xxh64_intdigest


def compute_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: Iterable[int], max_distance: int = 3
) -> list[set[int]]:
    components: list[set[int]] = []
    for fingerprint in set(fingerprints):
        adjacent = [
            component
            for component in components
            if any(
                ((fingerprint ^ member) % 2**64).bit_count() <= max_distance
                for member in component
            )
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{fingerprint}.union(*adjacent)]
    return components


def compute_removal_masks(rows: list[tuple], match_bytes: int = 50) -> list[list[bool]]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - match_bytes + 1):
            first_doc_by_window.setdefault(data[start : start + match_bytes], doc_id)
    masks = [[False] * len(data) for _, data in texts]
    for (doc_id, data), mask in zip(texts, masks):
        for start in range(len(data) - match_bytes + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + match_bytes]] < doc_id
            ):
                mask[start : start + match_bytes] = [True] * match_bytes
    return masks


def compute_contamination(
    rows: list[tuple], benchmark_items: list[tuple]
) -> list[tuple]:
    """Return each row's id, word count, matched word count, matched benchmark item ids and contamination flag."""
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        words = _words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 13], set()).add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_id, text in rows:
        words = _words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                item_ids,
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return results


def _words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text)))


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
