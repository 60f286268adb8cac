"""k-NN voting by full-vocabulary TF-IDF cosine similarity, over more labelled examples than fit on one worker.

The examples stay in a DataFrame, split into parts of bounded size with toxic examples first. Only the first part is
broadcast. The rest are cogrouped with the query texts in a shuffle, with one tile of texts and one part per task.

Once a text has been compared with every toxic example, further examples can only lower its vote. Its search therefore
stops early if none of its nearest neighbours is toxic and the vote is below `NEGLIGIBLE_VOTE`. All other texts are
compared with every example.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    avg,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from tracesift.functions.keys import hash_bucket
from tracesift.functions.sparse import SparseVectors
from tracesift.llm.kernels.arrays import to_list_array, lengths_to_offsets
from tracesift.llm.kernels.cosines import VOTER_DTYPE, CosineBlock
from tracesift.llm.kernels.terms import (
    HashedVocabulary,
    count_known_terms,
    compute_normalized_tfidf,
)
from tracesift.llm.tasks import WorkerCache, materialize_and_release, with_fields
from tracesift.operators.ranking import running_totals
from tracesift.session import materialize, materialize_with_metric

# Vote weight is cosine / (cosine distance + smoothing). Smoothing stops an exact match from deciding the vote alone.
VOTE_SMOOTHING = 0.1

NEGLIGIBLE_VOTE = 1e-4

# Each part is searched in blocks that start at this many examples and grow by doubling.
INITIAL_BLOCK_SIZE = 128
TILE_POSTINGS = 2_000_000
PARTS_PER_PASS = 6

VECTOR_SCHEMA = "terms array<int>, weights array<double>"
VOTERS_SCHEMA = (
    "voters array<struct<cosine: double, rank: long, doc_id: long, toxic: int>>"
)


@dataclass(frozen=True)
class ExampleIndex:
    """Search index whose `examples` holds `doc_id`, `toxic`, `terms` and `weights` for each example with any terms.

    Examples are searched one `part` at a time, in `seat` order. Similarity ties are broken by the higher `rank`.
    The first `toxic_parts` parts contain all toxic examples.
    """

    vocabulary: HashedVocabulary
    idf: np.ndarray
    examples: DataFrame
    parts: int
    toxic_parts: int
    base_rate: float


def index_examples(
    examples: DataFrame,
    vocabulary: HashedVocabulary,
    idf: np.ndarray,
    postings_per_part: int,
) -> ExampleIndex:
    """Index all examples (`doc_id`, `toxic`, `text`) in parts of about `postings_per_part` postings each."""
    broadcast = examples.sparkSession.sparkContext.broadcast((vocabulary, idf))
    vectors = with_fields(
        examples,
        VECTOR_SCHEMA,
        lambda texts: _to_unit_vectors(texts, *broadcast.value).to_arrow(),
        "text",
    )
    vectors, base_rate = materialize_with_metric(vectors.drop("text"), avg("toxic"))
    stats = vectors.where("size(terms) > 0").selectExpr(
        "doc_id",
        "toxic",
        "0 AS model",
        "1 AS examples",
        "size(terms) AS postings",
        "xxhash64(doc_id) AS draw",
        "element_at(terms, int(array_position(weights, array_max(weights)))) AS heaviest",
        "array_max(weights) AS weight",
    )
    ranked = running_totals(
        stats, ["model"], [desc("heaviest"), "weight", desc("doc_id")], ["examples"]
    )
    offsets = running_totals(
        ranked, ["model"], [desc("toxic"), "draw"], ["postings"]
    ).selectExpr(
        "doc_id",
        "toxic",
        "examples_so_far AS rank",
        "postings_so_far - postings AS seat",
    )
    layout = materialize(
        offsets.withColumn("part", expr(f"seat DIV {postings_per_part}"))
    )
    counts = (
        layout.selectExpr(
            "max(part) + 1 AS parts", "max(toxic * (part + 1)) AS toxic_parts"
        )
        .fillna(0)
        .first()
    )
    return ExampleIndex(
        vocabulary,
        idf,
        vectors.join(F.broadcast(layout.drop("toxic")), "doc_id"),
        *counts,
        base_rate,
    )


def compute_knn_votes(queries: DataFrame, index: ExampleIndex, k: int) -> DataFrame:
    """Return one row per `key` in `queries`, replacing `text` with its `voters` (nearest first) and their `vote`.

    The example whose rank equals a row's `own_rank` is excluded from its vote. No example has rank 0.
    """
    first_part = index.examples.where("part = 0").toArrow()
    cache = WorkerCache(
        queries.sparkSession, _build_part_state, index.vocabulary, index.idf, first_part
    )
    has_more_parts = index.parts > 1
    base_rate = index.base_rate

    def search_first_part(texts: pa.Array, own_ranks: pa.Array) -> tuple[pa.Array, ...]:
        vocabulary, idf, part = cache.get()
        vectors = _to_unit_vectors(texts, vocabulary, idf)
        voters, is_active = part.search(vectors, own_ranks.to_numpy(), k, base_rate)
        mask = (is_active & has_more_parts)[vectors.owners()]
        offsets = lengths_to_offsets(mask)[vectors.offsets]
        return (
            voters,
            to_list_array(vectors.buckets[mask], offsets),
            to_list_array(vectors.weights[mask], offsets),
        )

    first_pass = with_fields(
        queries,
        f"{VOTERS_SCHEMA}, {VECTOR_SCHEMA}",
        search_first_part,
        "text",
        "own_rank",
    ).drop("text")
    pending = materialize_and_release(first_pass.dropDuplicates(["key"]))
    next_part = 1
    done = pending.limit(0)
    vote = _weighted_toxic_vote(index.base_rate)
    while next_part < index.parts:
        is_active = size("terms") > 0
        if next_part >= index.toxic_parts:
            is_active &= array_contains("voters.toxic", 1) | (vote >= NEGLIGIBLE_VOTE)
        postings = pending.where(is_active).agg(F.sum(size("terms") + 2 * k)).first()[0]
        if not postings:
            break
        parts = range(
            next_part, min(2 * next_part + 1, next_part + PARTS_PER_PASS, index.parts)
        )
        updated = _search_parts(
            pending.where(is_active), index, parts, postings // TILE_POSTINGS + 1, k
        )
        done = done.unionByName(pending.where(~is_active))
        pending = materialize_and_release(updated)
        next_part = parts.stop
    return done.unionByName(pending).drop("terms", "weights").withColumn("vote", vote)


def vote_weight(cosine: Column | np.ndarray) -> Column | np.ndarray:
    """Return the weight of an example's vote, given its cosine similarity."""
    return cosine / (1 - cosine + VOTE_SMOOTHING)


def _weighted_toxic_vote(base_rate: float) -> Column:
    """Return the weighted toxic vote share. The base rate is a unit-weight prior that dominates if none is similar."""
    toxic = aggregate(
        "voters",
        lit(base_rate),
        lambda acc, x: acc + vote_weight(x["cosine"]) * x["toxic"],
    )
    return toxic / aggregate(
        "voters", lit(1.0), lambda acc, x: acc + vote_weight(x["cosine"])
    )


def _to_unit_vectors(
    texts: pa.Array, vocabulary: HashedVocabulary, idf: np.ndarray
) -> SparseVectors:
    rows, terms, counts = count_known_terms(texts, vocabulary)
    return SparseVectors(
        np.searchsorted(rows, np.arange(len(texts) + 1)),
        terms,
        compute_normalized_tfidf(rows, terms, counts, idf),
    )


def _search_parts(
    pending: DataFrame, index: ExampleIndex, parts: range, num_tiles: int, k: int
) -> DataFrame:
    """Update each `pending` row with the `k` nearest among its current `voters` and the examples in `parts`."""

    def search_tile(tile: pa.Table, part: pa.Table) -> pa.Table:
        vectors = SparseVectors.from_arrow(tile["terms"], tile["weights"])
        voters, _ = _IndexPart(part).search(vectors, tile["own_rank"].to_numpy(), k)
        return pa.table({"row_no": tile["row_no"], "voters": voters})

    def explode_range(ids: range) -> Column:
        return expr(f"explode(sequence({ids.start}L, {ids.stop - 1}L))")

    pending = materialize(pending.withColumn("row_no", monotonically_increasing_id()))
    queries = pending.select(
        "row_no",
        "own_rank",
        "terms",
        "weights",
        hash_bucket(num_tiles, "row_no").alias("tile"),
    )
    examples = index.examples.where(col("part").between(parts.start, parts.stop - 1))
    sides = queries.withColumn("part", explode_range(parts)), examples.withColumn(
        "tile", explode_range(range(num_tiles))
    )
    left, right = (
        df.repartition(2 * num_tiles * len(parts), "tile", "part").groupBy(
            "tile", "part"
        )
        for df in sides
    )
    candidates = left.cogroup(right).applyInArrow(
        search_tile, f"row_no long, {VOTERS_SCHEMA}"
    )
    candidates = candidates.groupBy("row_no").agg(
        flatten(collect_list("voters")).alias("found")
    )
    nearest = F.slice(sort_array(concat("voters", "found"), asc=False), 1, k)
    return (
        pending.join(candidates, "row_no")
        .withColumn("voters", nearest)
        .drop("found", "row_no")
    )


class _IndexPart:
    def __init__(self, examples: pa.Table):
        examples = examples.sort_by("seat")
        self._blocks = []
        start = 0
        while len(block := examples.slice(start, max(start, INITIAL_BLOCK_SIZE))):
            voters = np.zeros(len(block), VOTER_DTYPE)
            for name in VOTER_DTYPE.names[1:]:
                voters[name] = block[name].to_numpy()
            self._blocks.append(
                (
                    CosineBlock(
                        SparseVectors.from_arrow(block["terms"], block["weights"]),
                        voters,
                    ),
                    voters,
                )
            )
            start += len(block)

    def search(
        self,
        queries: SparseVectors,
        own_ranks: np.ndarray,
        k: int,
        base_rate: float | None = None,
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each query's nearest neighbours in this part, and whether its search must continue.

        Passing `base_rate` enables early stopping. This is only valid for the first part, which has no earlier voters.
        """
        nearest = np.zeros((len(queries), k), VOTER_DTYPE)
        is_active = np.diff(queries.offsets) > 0
        for block, voters in self._blocks:
            block.improve(nearest, queries, own_ranks, np.flatnonzero(is_active))
            if base_rate is not None and not voters["toxic"][-1]:
                prior_only_votes = base_rate / (
                    1 + vote_weight(nearest["cosine"]).sum(axis=1)
                )
                is_active &= nearest["toxic"].any(axis=1) | (
                    prior_only_votes >= NEGLIGIBLE_VOTE
                )
        is_match = nearest["cosine"] > 0
        fields = pa.StructArray.from_arrays(
            [nearest[name][is_match] for name in VOTER_DTYPE.names], VOTER_DTYPE.names
        )
        return (
            to_list_array(fields, lengths_to_offsets(is_match.sum(axis=1))),
            is_active,
        )


def _build_part_state(
    vocabulary: HashedVocabulary, idf: np.ndarray, examples: pa.Table
) -> tuple:
    return vocabulary, idf, _IndexPart(examples)
