"""Language identification by minimum code length under prediction by partial matching (PPM) models."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, expr, lit

from tracesift.llm.kernels.arrays import (
    to_list_array,
    byte_view,
    list_view,
    find_run_offsets,
)
from tracesift.llm.kernels.ppm import (
    EMPTY_CONTEXT,
    MAX_ORDER,
    ContextTree,
    extract_ngrams,
)
from tracesift.llm.tasks import (
    SLICE_BYTES,
    WorkerCache,
    limit_arrow_batch_size,
    with_fields,
)
from tracesift.session import materialize

UNDETERMINED = "und"
CONTEXT_ORDER = 3
MAX_NGRAMS = 2_000_000

# Limits on the counts a task buffers before flushing, and on the code lengths it precomputes.
MAX_PENDING_COUNTS = 2_000_000
MAX_PRECOMPUTED_LENGTHS = 4_000_000

# Branch 0 of a context tree is the empty context; the other branches group contexts by their last byte. Encoding a byte
# needs only its context's branch and branch 0. Branch IDs are consecutive across languages, sorted by language name.
NUM_BRANCHES = 257


@dataclass(frozen=True)
class LanguageModel:
    """N-gram counts (`lang`, `gram`, `count`) for contexts of up to `order` bytes. They can be saved as a normal table.

    The model is broadcast in parts of about `max_grams` n-grams, or of a single branch if that is larger.
    """

    counts: DataFrame
    order: int
    max_grams: int = MAX_NGRAMS


def fit_language_model(
    docs: DataFrame, *, order: int = CONTEXT_ORDER, max_grams: int = MAX_NGRAMS
) -> LanguageModel:
    """Fit a model by counting the byte n-grams of `text` per `lang`. Rows with a null in either column are ignored.

    Rows are not deduplicated and n-grams are not pruned. A model with more than `max_grams` n-grams is applied in
    parts, with one pass over the texts per part, and produces the same code lengths.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    limit_arrow_batch_size(docs.sparkSession)
    labeled_docs = docs.selectExpr("string(lang) AS lang", "text").dropna()
    longest_ngram_counts = labeled_docs.mapInArrow(
        lambda batches: _count(batches, order), "lang string, gram long, count long"
    )
    sentinels_sql = ", ".join(f"{1 << 8 * size}L" for size in range(1, order + 2))
    counts = materialize(
        longest_ngram_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .selectExpr("*", f"explode(array({sentinels_sql})) AS one")
        .where("gram >= one")
        .groupBy("lang", expr("gram % one + one AS gram"))
        .agg(F.sum("count").alias("count"))
    )
    return LanguageModel(counts, order, max_grams)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full `text`'s predicted language (`lang_pred`), posterior probability (`score`) and code length (`bits`).

    Ties go to the language whose name sorts first. Null texts, texts without letters, and all texts under an empty
    model get `und` with score 0 and null bits. Rows are scored independently. Existing output columns are overwritten.
    """
    languages, parts = _plan_model_parts(model)
    partial_bits_cols = []
    for part in parts[:-1]:
        docs = materialize(
            _with_code_lengths(
                docs, _broadcast_coder(model, languages, part), partial_bits_cols
            )
        )
        partial_bits_cols = ["bits"]
    coder = _broadcast_coder(model, languages, parts[-1])
    fields = "lang_pred string, score double, bits double"
    has_letter = coalesce(col("text").rlike(r"\p{L}"), lit(False))
    return with_fields(
        docs,
        fields,
        lambda *columns: coder.get().predict(*columns),
        "text",
        has_letter,
        *partial_bits_cols,
    )


def _branch_id() -> Column:
    return expr(f"IF(gram DIV 256 = {EMPTY_CONTEXT}, 0, gram DIV 256 % 256 + 1)")


def _plan_model_parts(model: LanguageModel) -> tuple[list[str], list[range]]:
    """Return the model's sorted languages and the range of branch IDs in each part."""
    branch_sizes = sorted(model.counts.groupBy("lang", _branch_id()).count().collect())
    languages = sorted({lang for lang, _, _ in branch_sizes})
    starts, part_size = [0], 0
    for lang, branch, size in branch_sizes:
        if part_size and part_size + size > model.max_grams:
            starts.append(languages.index(lang) * NUM_BRANCHES + branch)
            part_size = 0
        part_size += size
    return languages, [
        range(*bounds) for bounds in pairwise([*starts, len(languages) * NUM_BRANCHES])
    ]


def _broadcast_coder(
    model: LanguageModel, languages: list[str], part: range
) -> WorkerCache:
    branch_id = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    ) * NUM_BRANCHES + _branch_id()
    is_needed = branch_id.between(part.start, part.stop - 1) | (
        branch_id == part.start // NUM_BRANCHES * NUM_BRANCHES
    )
    counts = model.counts.where(is_needed).toArrow()
    return WorkerCache(
        model.counts.sparkSession, _Coder, counts, model.order, languages, part
    )


def _with_code_lengths(
    docs: DataFrame, coder: WorkerCache, partial_bits_cols: list[str]
) -> DataFrame:
    """Set `bits` to an array of each text's cumulative code length per language."""

    def compute_bits(*columns: pa.Array) -> list[pa.Array]:
        bits = coder.get().bits(*columns)
        return [to_list_array(bits.T.ravel(), np.arange(bits.shape[1] + 1) * len(bits))]

    return with_fields(
        docs, "bits array<double>", compute_bits, "text", *partial_bits_cols
    )


def _iter_ngram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of `texts` in bounded batches, along with the text offsets within each batch."""
    data, offsets = byte_view(texts)
    for start in range(0, len(data), 2 * SLICE_BYTES):
        stop = min(start + 2 * SLICE_BYTES, len(data))
        yield extract_ngrams(data, offsets, order, start, stop), np.clip(
            offsets, start, stop
        ) - start


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    pending: dict[str, list] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while pending:
            lang, partial_counts = pending.popitem()
            ngrams, counts = map(np.concatenate, zip(*partial_counts))
            sort_indices = np.argsort(ngrams)
            run_starts = find_run_offsets(ngrams[sort_indices])[:-1]
            columns = [
                pa.repeat(lang, len(run_starts)),
                ngrams[sort_indices[run_starts]],
                np.add.reduceat(counts[sort_indices], run_starts),
            ]
            yield pa.record_batch(columns, ["lang", "gram", "count"])

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for ngrams, _ in _iter_ngram_batches(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                pending.setdefault(lang, []).append(
                    np.unique(ngrams, return_counts=True)
                )
                if (
                    sum(
                        len(counts)
                        for partial_counts in pending.values()
                        for _, counts in partial_counts
                    )
                    > MAX_PENDING_COUNTS
                ):
                    yield from flush()
    yield from flush()


class _Coder:
    """Scores texts against one part of the model, with precomputed code lengths for the most frequent n-grams."""

    def __init__(self, counts: pa.Table, order: int, languages: list[str], part: range):
        self._order = order
        self._languages = languages
        self._part = part
        self._trees = {}
        for lang in pc.unique(counts["lang"]).to_pylist():
            table = counts.filter(pc.equal(counts["lang"], lang))
            self._trees[languages.index(lang)] = ContextTree(
                table["gram"].to_numpy(), table["count"].to_numpy()
            )
        ngrams_by_count = pd.unique(
            counts["gram"].to_numpy()[np.argsort(-counts["count"].to_numpy())]
        )
        self._common = pd.Index(
            ngrams_by_count[: MAX_PRECOMPUTED_LENGTHS // max(len(self._trees), 1)]
        )
        self._lengths = {
            lang_id: self._own_bits(lang_id, self._common.to_numpy())
            for lang_id in self._trees
        }

    def predict(
        self,
        texts: pa.Array,
        has_letter: pa.Array,
        partial_bits: pa.Array | None = None,
    ) -> tuple:
        if not self._trees:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        bits = self.bits(texts, partial_bits)
        best_lang_ids = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        scores = 1 / np.exp2(min_bits - bits).sum(axis=0)
        return (
            pc.if_else(
                has_letter, pa.array(self._languages).take(best_lang_ids), UNDETERMINED
            ),
            pc.if_else(has_letter, scores, 0.0),
            pc.if_else(has_letter, min_bits, None),
        )

    def bits(self, texts: pa.Array, partial_bits: pa.Array | None = None) -> np.ndarray:
        """Return this part's code lengths as a (language, text) matrix, plus any `partial_bits` from earlier parts."""
        bits = np.zeros((len(self._languages), len(texts)))
        for ngrams, offsets in _iter_ngram_batches(texts, self._order):
            cache_indices = self._common.get_indexer(ngrams)
            misses = np.flatnonzero(cache_indices < 0)
            rare_ngrams, rare_indices = np.unique(ngrams[misses], return_inverse=True)
            rows = np.flatnonzero(np.diff(offsets))
            for lang_id, lengths in self._lengths.items():
                bits_per_byte = lengths.take(cache_indices)
                bits_per_byte[misses] = self._own_bits(lang_id, rare_ngrams)[
                    rare_indices
                ]
                bits[lang_id, rows] += np.add.reduceat(bits_per_byte, offsets[rows])
        return (
            bits
            if partial_bits is None
            else bits + list_view(partial_bits)[0].reshape(len(texts), -1).T
        )

    def _own_bits(self, lang_id: int, ngrams: np.ndarray) -> np.ndarray:
        branch_ids = lang_id * NUM_BRANCHES + np.where(
            ngrams >> 8 == EMPTY_CONTEXT, 0, (ngrams >> 8) % 256 + 1
        )
        return self._trees[lang_id].bits(ngrams) * (
            (branch_ids >= self._part.start) & (branch_ids < self._part.stop)
        )
