"""Exact nearest-centre search that computes only a small fraction of the pairwise distances.

A log text is a *template* of common words plus a few rare ones such as ids. Many vectors share a template, so each
template's distances to the centres are computed only once. A vector has the same nearest centre as its template,
unless a centre sharing one of its rare words is closer. An inverted index from bucket to centres finds those candidates.
"""

from collections.abc import Iterator

import numpy as np

from tracesift.defaults import DECIMALS
from tracesift.functions.sparse import (
    BLOCK_CELLS,
    SparseVectors,
    iter_distance_blocks,
    argmin_with_tolerance,
)

# Templates use the buckets that occur in more than a threshold fraction of vectors. The lowest-cost threshold is chosen.
TEMPLATE_FREQUENCY_THRESHOLDS = (0.002, 0.01, 0.04, 0.2)
# Approximate cost of one candidate from the inverted index, relative to one template-to-centre distance.
CANDIDATE_COST = 8


class TemplateSearch:
    """Template-based nearest-centre search for one batch of `rows`.

    `cost` is the estimated cost in distance-matrix elements, and `measured` counts the distances actually computed.
    """

    def __init__(self, rows: SparseVectors, centres: SparseVectors):
        num_buckets = (
            int(max(rows.buckets.max(initial=0), centres.buckets.max(initial=0))) + 1
        )
        self.cost, is_common = min(
            _iter_candidate_splits(rows, centres, num_buckets),
            key=lambda split: split[0],
        )
        self._centres = centres
        self._wordings, self._wording_of = rows.only(is_common).distinct()
        self._rare = rows.only(~is_common)
        self._holders = centres.only(~is_common).transposed(num_buckets)
        self._rows_at_once = max(BLOCK_CELLS // len(centres), 1)
        self._overlaps = np.zeros(self._rows_at_once * len(centres))
        self.measured = 0

    def nearest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centre and the squared distance to it, matching `sparse.nearest`."""
        labels = np.zeros(len(self._rare), np.int64)
        min_distances = np.zeros(len(self._rare))
        rows_by_template = np.argsort(self._wording_of, kind="stable")
        starts = np.searchsorted(
            self._wording_of[rows_by_template], np.arange(len(self._wordings) + 1)
        )
        for template_ids, template_distances in iter_distance_blocks(
            self._wordings, self._centres
        ):
            self.measured += template_distances.size
            template_centres = argmin_with_tolerance(template_distances)
            block_rows = rows_by_template[
                starts[template_ids[0]] : starts[template_ids[-1] + 1]
            ]
            for rows in np.split(
                block_rows,
                range(self._rows_at_once, len(block_rows), self._rows_at_once),
            ):
                template_indices = self._wording_of[rows] - template_ids[0]
                labels[rows], min_distances[rows] = self._settle(
                    self._rare.take(rows),
                    template_indices,
                    template_centres[template_indices],
                    template_distances,
                )
        return labels, np.maximum(min_distances, 0)

    def _settle(
        self,
        rare: SparseVectors,
        template_indices: np.ndarray,
        baseline_centres: np.ndarray,
        template_distances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the nearest of each row's baseline centre and the candidates that share one of its rare buckets.

        `template_indices` maps each row to its template's row in `template_distances`.
        """
        postings = self._holders.take(rare.buckets)
        entry_indices = postings.owners()
        rows = rare.owners()[entry_indices]
        candidates = postings.buckets
        flat_indices = rows * len(self._centres) + candidates
        np.add.at(
            self._overlaps, flat_indices, rare.weights[entry_indices] * postings.weights
        )
        candidate_distances = (
            template_distances[template_indices[rows], candidates]
            - 2 * self._overlaps[flat_indices]
        )
        baseline_distances = template_distances[template_indices, baseline_centres]
        self._overlaps[flat_indices] = 0
        self.measured += len(flat_indices)

        shortlist = np.flatnonzero(
            candidate_distances <= (baseline_distances + 10.0**-DECIMALS)[rows]
        )
        rows = np.append(np.arange(len(rare)), rows[shortlist])
        centres = np.append(baseline_centres, candidates[shortlist])
        distances = (
            np.append(baseline_distances, candidate_distances[shortlist])
            + rare.square_norms()[rows]
        )
        order = np.lexsort((centres, distances.round(DECIMALS), rows))
        best = order[np.searchsorted(rows[order], np.arange(len(rare)))]
        return centres[best], distances[best]


def _iter_candidate_splits(
    rows: SparseVectors, centres: SparseVectors, num_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the estimated search cost and template bucket mask for each of `TEMPLATE_FREQUENCY_THRESHOLDS`."""
    rows_per_bucket = np.bincount(rows.buckets, minlength=num_buckets)
    candidate_counts = rows_per_bucket * np.bincount(
        centres.buckets, minlength=num_buckets
    )
    # Treat buckets with negative weights as common: sharing a rare bucket must never increase the distance.
    has_negative_weight = np.zeros(num_buckets, bool)
    for vectors in (rows, centres):
        has_negative_weight[vectors.buckets[vectors.weights < 0]] = True
    # Count distinct templates using a random projection.
    row_indices = rows.owners()
    projected = (
        rows.weights * np.random.default_rng(0).random(num_buckets)[rows.buckets]
    )
    for threshold in TEMPLATE_FREQUENCY_THRESHOLDS:
        is_common = has_negative_weight | (rows_per_bucket > threshold * len(rows))
        num_templates = len(
            np.unique(
                np.bincount(row_indices, projected * is_common[rows.buckets], len(rows))
            )
        )
        yield num_templates * len(centres) + CANDIDATE_COST * int(
            candidate_counts[~is_common].sum()
        ), is_common
