"""Toxicity scoring with k-nearest neighbours (k-NN) over labelled examples, using exact TF-IDF cosine similarity.

Abuse is often a few words in a long text, so similarity over all words mostly reflects topic. The vocabulary is
therefore limited to terms that predict the label, and all other words share one out-of-vocabulary term. Neighbours cast
distance-weighted votes, which are calibrated using leave-one-out predictions on the training examples.
Texts with no vocabulary terms fall back to a search, using all words, over the examples that also have none.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tracesift.functions.keys import fingerprint
from tracesift.llm.example_search import (
    ExampleIndex,
    compute_knn_votes,
    index_examples,
    vote_weight,
)
from tracesift.llm.kernels.arrays import (
    to_list_array,
    list_view,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_bytes,
)
from tracesift.llm.kernels.block_max import BlockMaxIndex
from tracesift.llm.kernels.shingles import (
    are_near_copies,
    band_keys,
    flag_near_duplicates,
    iter_shingle_sets,
)
from tracesift.llm.kernels.terms import (
    HashedVocabulary,
    Vocabulary,
    count_known_terms,
    count_terms,
    compute_normalized_tfidf,
)
from tracesift.llm.tasks import (
    WorkerCache,
    columns_except,
    map_batches,
    measured,
    with_fields,
)
from tracesift.operators.ranking import running_totals
from tracesift.session import materialize

SLICE_BYTES = 4 << 20
VOTE_BINS = 20

PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>"
)
EVIDENCE_EXPR = "struct(one.doc_id AS doc_id, one.toxic AS toxic, one.cosine AS cosine)"

# z-score for the Wilson lower bound on a term's toxicity rate, used in feature selection.
CONFIDENCE_Z = 3

Calibration = tuple[list[float], list[float]]


@dataclass(frozen=True)
class ToxicityConfig:
    """Hyperparameters and size limits for the toxicity model.

    `neighbours` is the k in k-NN. A term is selected if the lower bound on its toxicity rate is at least
    `base_rate + min_lift * (1 - base_rate)`. Set `min_lift` to None to disable this filter.

    The model is broadcast, so its size is capped: it is fitted on the `max_examples` labelled documents with the lowest
    id hashes, indexes as many of them as fit in `max_postings` postings, and keeps the `max_terms` terms that occur in
    the most toxic-labelled examples. The last two limits don't apply to examples with no vocabulary terms: if any of
    them is toxic, they are all indexed, in shards of `max_postings` postings.
    """

    neighbours: int = 15
    min_lift: float | None = 0.25
    max_examples: int = 200_000
    max_postings: int = 2_000_000
    max_terms: int = 200_000


@dataclass(frozen=True)
class FallbackModel:
    """An index over all words of the examples with no vocabulary terms, and the calibration curve for their votes."""

    index: ExampleIndex
    calibration: Calibration


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN toxicity model.

    `examples` has the columns `doc_id`, `toxic`, `terms` and `counts`. `calibration` maps raw votes to scores.
    `fallback` scores texts with no `vocabulary` terms, and is None if every toxic example contains such a term.
    """

    vocabulary: pa.Array
    idf: np.ndarray
    examples: pa.Table
    neighbours: int
    calibration: Calibration = ([0.0, 1.0], [0.0, 1.0])
    fallback: FallbackModel | None = None


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on the `docs` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`. IDF uses all `docs`.

    Null ids and labels are ignored, and conflicting labels resolve to toxic. Null texts are treated as empty. Exact and
    near duplicates count as one example, as all their words would otherwise look predictive of the label. Near
    duplicates have the same label and a Jaccard similarity of at least 0.8 between their 5-word shingles.
    """
    sampled_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(config.max_examples)
    )
    texts = docs.select(col("doc_id").cast("long"), _text())
    examples, base_rate = _drop_near_duplicate_examples(
        texts.join(broadcast(sampled_labels), "doc_id")
    )
    model = _fit_calibrated_model(
        texts, examples, _select_terms(examples, base_rate, config), config
    )
    if not _filter_without_terms(examples.where("toxic = 1"), model.vocabulary).count():
        return model
    fallback_ids = materialize(
        _filter_without_terms(examples, model.vocabulary).select("doc_id")
    )
    return replace(
        model,
        fallback=_fit_fallback(
            texts, examples.join(broadcast(fallback_ids), "doc_id"), config
        ),
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each full `text`, and its neighbours as `evidence`, nearest first.

    Texts with no vocabulary terms are scored by the fallback model. If there is none, no toxic example could match
    them; like null or empty texts, they get no evidence and the score calibrated for such texts during training. A
    model with no examples scores everything 0. Ties between neighbours are broken deterministically, and identical
    texts get identical scores. Existing `score` and `evidence` columns are replaced.

    The fallback search terminates early once it is certain that no neighbour is toxic and that the vote is below
    0.0001. In that case, `evidence` holds the nearest non-toxic examples found so far.
    """
    if model.fallback is None:
        return _with_votes(docs, model, lit(None).cast("long"))
    keyed_docs = _with_text_key(
        docs, struct(*columns_except(docs, ["score", "evidence"])).alias("doc")
    )
    return keyed_docs.join(_score_distinct_texts(docs, model), "key").select(
        "doc.*", "score", "evidence"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, with their columns unchanged."""
    if model.fallback is not None:
        toxic_keys = measured(
            _score_distinct_texts(docs, model)
            .where(col("score") >= threshold)
            .select("key")
        )
        return (
            _with_text_key(docs, struct("*").alias("doc"))
            .join(toxic_keys, "key", "left_anti")
            .select("doc.*")
        )
    scored = with_toxicity(docs.select(struct("*").alias("doc"), "text"), model)
    return scored.where(col("score") < threshold).select("doc.*")


def _text() -> Column:
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def _fit_calibrated_model(
    texts: DataFrame, examples: DataFrame, vocabulary: pa.Array, config: ToxicityConfig
) -> ToxicityModel:
    idf = _compute_idf(texts, vocabulary)
    model = ToxicityModel(
        vocabulary,
        idf,
        _collect_example_vectors(examples, vocabulary, config.max_postings),
        config.neighbours,
    )
    return replace(
        model, calibration=_calibration(_with_votes(examples, model, col("doc_id")))
    )


def _fit_fallback(
    texts: DataFrame, examples: DataFrame, config: ToxicityConfig
) -> FallbackModel:
    vocabulary = HashedVocabulary(
        _as_vocabulary(_count_examples_per_term(examples).select("term"))
    )
    index = index_examples(
        examples, vocabulary, _compute_idf(texts, vocabulary), config.max_postings
    )
    ranks = materialize(index.examples.selectExpr("doc_id AS key", "rank AS own_rank"))
    ranked = (
        examples.withColumnRenamed("doc_id", "key")
        .join(broadcast(ranks), "key", "left")
        .fillna(0, "own_rank")
    )
    votes = compute_knn_votes(ranked, index, config.neighbours)
    return FallbackModel(index, _calibration(votes.withColumnRenamed("vote", "score")))


def _with_text_key(docs: DataFrame, *other_cols: Column) -> DataFrame:
    return docs.select(*other_cols, _text()).withColumn("key", fingerprint(["text"]))


def _score_distinct_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `key`, `score` and `evidence` per distinct text, using the fallback for texts with no vocabulary terms."""
    scorer = WorkerCache(docs.sparkSession, _KnnScorer, replace(model, fallback=None))
    calibration = model.fallback.calibration

    def score_texts(texts: pa.Array) -> tuple:
        return scorer.get().vote(texts, pa.nulls(len(texts)))

    @arrow_udf("double")
    def calibrate(votes: pa.Array) -> pa.Array:
        return pa.array(np.interp(votes.to_numpy(), *calibration))

    scored = with_fields(
        _with_text_key(docs),
        f"{PREDICTION_SCHEMA}, is_bare boolean",
        score_texts,
        "text",
        slice_bytes=SLICE_BYTES,
    )
    fallback_queries = scored.withColumns(
        {"text": expr("IF(is_bare, text, '')"), "own_rank": lit(0)}
    )
    return compute_knn_votes(
        fallback_queries, model.fallback.index, model.neighbours
    ).select(
        "key",
        when(col("is_bare"), calibrate("vote")).otherwise(col("score")).alias("score"),
        expr(
            f"IF(is_bare, transform(voters, one -> {EVIDENCE_EXPR}), evidence) AS evidence"
        ),
    )


def _calibration(votes: DataFrame) -> Calibration:
    aggregates = (
        F.sum(col("score").cast("decimal(20, 12)")).cast("double"),
        F.sum("toxic"),
        count("*"),
    )
    bins = votes.groupBy(floor(col("score") * VOTE_BINS)).agg(*aggregates).collect()
    return _fit_isotonic_calibration([row[1:] for row in sorted(bins)])


def _filter_without_terms(examples: DataFrame, vocabulary: pa.Array) -> DataFrame:
    broadcast_vocab = examples.sparkSession.sparkContext.broadcast(vocabulary)

    def has_term(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.bincount(
                count_known_terms(texts, broadcast_vocab.value)[0], minlength=len(texts)
            )
            > 0
        ]

    flagged = with_fields(
        examples, "has_term boolean", has_term, "text", slice_bytes=SLICE_BYTES
    )
    return flagged.where("NOT has_term").drop("has_term")


def _with_votes(
    docs: DataFrame, model: ToxicityModel, excluded_id: Column
) -> DataFrame:
    scorer = WorkerCache(docs.sparkSession, _KnnScorer, model)
    return with_fields(
        docs,
        PREDICTION_SCHEMA,
        lambda *columns: scorer.get().vote(*columns)[:2],
        _text(),
        excluded_id,
        slice_bytes=SLICE_BYTES,
    )


def _drop_near_duplicate_examples(examples: DataFrame) -> tuple[DataFrame, float]:
    """Drop near duplicates of earlier examples, and return the remaining examples and their toxicity rate."""

    def compute_sketches(texts: pa.Array) -> list[list]:
        return [list(map(band_keys, iter_shingle_sets(texts)))]

    example_key = struct(
        "doc_id",
        xxhash64("text").alias("version"),
        monotonically_increasing_id().alias("copy"),
    )
    with_sketches = with_fields(
        examples, "sketch array<long>", compute_sketches, "text"
    )
    examples = materialize(with_sketches.withColumn("example", example_key))
    unique_keys = examples.select("example", "toxic").join(
        _find_near_duplicates(examples), "example", "left_anti"
    )
    unique_keys = materialize(
        unique_keys.groupBy("example.doc_id", "toxic").agg(
            F.min("example").alias("example")
        )
    )
    deduplicated = examples.join(
        broadcast(unique_keys.select("example")), "example"
    ).select("doc_id", "toxic", "text")
    return deduplicated, unique_keys.agg(avg("toxic")).first()[0] or 0.0


def _find_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return the `example` keys of verified near duplicates of an earlier example in the same LSH bucket of `sketch`.

    Each example is compared with the first one in each of its buckets, which removes large duplicate clusters without
    collecting them in a single task. The remaining examples in each bucket are then compared pairwise.
    """
    key_schema = examples.schema["example"].dataType

    def verify_pairs(texts: pa.Array, originals: pa.Array) -> list[list]:
        return [
            list(
                map(
                    are_near_copies,
                    iter_shingle_sets(texts),
                    iter_shingle_sets(originals),
                )
            )
        ]

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([(name, "ascending") for name in key_schema.names])
        texts = bucket["text"].combine_chunks()
        shingle_sets = [
            shingles
            for rows in slice_by_bytes(texts, SLICE_BYTES)
            for shingles in iter_shingle_sets(texts[rows])
        ]
        return bucket.select(key_schema.names).filter(
            flag_near_duplicates(shingle_sets)
        )

    texts = examples.select("example", "text")
    members = examples.select(
        "example",
        expr("explode(transform(sketch, band -> xxhash64(band, toxic))) AS bucket"),
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("example").alias("first"), count("*").alias("size")
    )
    candidates = members.join(
        measured(bucket_stats.where("size > 1").drop("size")), "bucket"
    )
    candidates = materialize(candidates.where(col("example") != col("first")))

    originals = texts.toDF("first", "original").join(
        broadcast(candidates.select("first").distinct()), "first"
    )
    pairs = texts.join(
        measured(candidates.select("example", "first").distinct()), "example"
    )
    verified = with_fields(
        pairs.join(measured(originals), "first"),
        "is_copy boolean",
        verify_pairs,
        "text",
        "original",
    )
    duplicates = materialize(verified.where("is_copy").select("example").distinct())

    remaining = candidates.join(broadcast(duplicates), "example", "left_anti").select(
        "example", "bucket"
    )
    remaining = remaining.join(
        measured(
            remaining.groupBy("bucket").count().where("count > 1").select("bucket")
        ),
        "bucket",
    )
    buckets = (
        texts.join(measured(remaining), "example")
        .select("example.*", "text", "bucket")
        .groupBy("bucket")
    )
    return duplicates.union(
        buckets.applyInArrow(find_bucket_duplicates, key_schema.toNullable()).select(
            struct("*")
        )
    )


def _count_examples_per_term(examples: DataFrame) -> DataFrame:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], SLICE_BYTES)
        ):
            vocabulary, rows, terms, _ = count_terms(chunk["text"])
            doc_freqs = np.bincount(terms, minlength=len(vocabulary))
            toxic_counts = np.bincount(
                terms[chunk["toxic"].to_numpy()[rows] == 1], minlength=len(vocabulary)
            )
            yield pa.record_batch(
                [vocabulary, doc_freqs, toxic_counts], ["term", "holders", "toxic"]
            )

    counts = map_batches(
        examples, count_doc_freqs, "term string, holders long, toxic long"
    )
    return counts.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )


def _select_terms(
    examples: DataFrame, base_rate: float, config: ToxicityConfig
) -> pa.Array:
    counts = _count_examples_per_term(examples)
    if config.min_lift is not None:
        doc_freq = col("holders")
        toxic_count = col("toxic")
        z = CONFIDENCE_Z
        wilson_lower_bound = (
            toxic_count
            + z * z / 2
            - z * sqrt(toxic_count * (1 - toxic_count / doc_freq) + z * z / 4)
        ) / (doc_freq + z * z)
        counts = counts.where(
            wilson_lower_bound >= base_rate + config.min_lift * (1 - base_rate)
        )
    return _as_vocabulary(counts.orderBy(desc("toxic"), "term").limit(config.max_terms))


def _as_vocabulary(terms: DataFrame) -> pa.Array:
    return terms.toArrow()["term"].combine_chunks().cast(pa.string()).sort()


def _compute_idf(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency. The last `doc_freqs` entry counts all documents."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(broadcast_vocab.value) + 2, np.int64)
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], SLICE_BYTES)
        ):
            doc_freqs += np.append(
                np.bincount(
                    count_terms(chunk, broadcast_vocab.value)[2],
                    minlength=len(doc_freqs) - 1,
                ),
                len(chunk),
            )
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["term", "holders"]
        )

    counts = map_batches(
        texts.select("text"), count_doc_freqs, "term long, holders long"
    )
    counts = counts.groupBy("term").sum("holders").toArrow()
    doc_freqs = np.zeros(len(vocabulary) + 2)
    doc_freqs[counts[0].to_numpy()] = counts[1].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _collect_example_vectors(
    examples: DataFrame, vocabulary: pa.Array, max_postings: int
) -> pa.Table:
    broadcast_vocab = examples.sparkSession.sparkContext.broadcast(vocabulary)

    def vectorize(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        rows, terms, counts = count_known_terms(texts, broadcast_vocab.value)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return to_list_array(terms, offsets), to_list_array(
            counts.astype(np.int32), offsets
        )

    vectors = with_fields(
        examples,
        "terms array<int>, counts array<int>",
        vectorize,
        "text",
        slice_bytes=SLICE_BYTES,
    )
    with_sizes = vectors.drop("text").selectExpr(
        "*", "0 AS model", "size(terms) AS postings", "xxhash64(doc_id) AS draw"
    )
    within_budget = running_totals(with_sizes, ["model"], ["draw"], ["postings"]).where(
        col("postings_so_far") <= max_postings
    )
    return (
        within_budget.select("doc_id", "toxic", "terms", "counts")
        .toArrow()
        .sort_by("doc_id")
    )


def _fit_isotonic_calibration(bins: list[tuple[float, int, int]]) -> Calibration:
    """Fit a non-decreasing curve from mean vote to toxicity rate with the pool adjacent violators algorithm.

    Each bin is a (vote sum, toxic count, size) tuple. It is smoothed with one pseudo-example, labelled with the bin's
    mean vote, so that sparse bins don't produce overconfident scores.
    """
    pools: list[np.ndarray] = []
    for votes, toxic_count, size in bins:
        pool = np.array([votes + votes / size, toxic_count + votes / size, size + 1])
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    votes, toxicity_rates = (
        [float(pool[column] / pool[2]) for pool in pools] for column in (0, 1)
    )
    return [0.0, *votes, 1.0], [0.0, *toxicity_rates, 1.0]


class _KnnScorer:
    def __init__(self, model: ToxicityModel):
        examples, idf = model.examples, model.idf
        self._vocabulary = model.vocabulary
        self._idf = idf
        self._neighbours = model.neighbours
        self._calibration = model.calibration
        self._base_rate = pc.mean(examples["toxic"]).as_py() or 0.0
        examples = examples.filter(
            pc.greater(pc.list_value_length(examples["terms"]), 0)
        )
        (terms, offsets), (counts, _) = (
            list_view(examples[name].combine_chunks()) for name in ("terms", "counts")
        )
        rows = offsets_to_parent_indices(offsets)
        weights = compute_normalized_tfidf(rows, terms, counts, idf)
        # Cluster examples by their highest-weighted term to keep the block-max upper bounds tight.
        top_term_indices = np.lexsort((-weights, rows))[offsets[:-1]]
        order = np.lexsort((-weights[top_term_indices], terms[top_term_indices]))
        self._ids = examples["doc_id"].to_numpy()[order]
        self._labels = examples["toxic"].to_numpy()[order]
        self._index = BlockMaxIndex(terms, np.argsort(order)[rows], weights, len(idf))

    def vote(
        self, texts: pa.Array, excluded_ids: pa.Array
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return each text's score, its evidence, and a flag that is true if it has no vocabulary terms."""
        rows, terms, counts = count_known_terms(texts, self._vocabulary)
        weights = compute_normalized_tfidf(rows, terms, counts, self._idf)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        neighbour_counts = np.zeros(len(texts), np.int64)
        neighbours = [np.zeros(0, np.int64)]
        cosines = [np.zeros(0)]
        for row in np.flatnonzero(np.diff(offsets)):
            term_slice = slice(offsets[row], offsets[row + 1])
            candidates, similarities = self._index.search(
                terms[term_slice], weights[term_slice], self._neighbours + 1
            )
            top_k = np.flatnonzero(self._ids[candidates] != excluded_ids[row].as_py())[
                : self._neighbours
            ]
            neighbour_counts[row] = len(top_k)
            neighbours.append(candidates[top_k])
            cosines.append(similarities[top_k])

        neighbours = np.concatenate(neighbours)
        cosines = np.concatenate(cosines)
        neighbour_offsets = lengths_to_offsets(neighbour_counts)
        vote_weights = vote_weight(cosines)
        rows = offsets_to_parent_indices(neighbour_offsets)
        # The base rate acts as a prior with weight 1, which dominates when there are no close neighbours.
        toxic_weight = self._base_rate + np.bincount(
            rows, vote_weights * self._labels[neighbours], len(texts)
        )
        votes = toxic_weight / (1 + np.bincount(rows, vote_weights, len(texts)))
        fields = [self._ids[neighbours], self._labels[neighbours], cosines]
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "cosine"])
        return (
            np.interp(votes, *self._calibration),
            to_list_array(evidence, neighbour_offsets),
            np.diff(offsets) == 0,
        )
