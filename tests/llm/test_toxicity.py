import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, collect_as_dicts
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, prose, create_df
from tracesift.llm.example_search import NEGLIGIBLE_VOTE, compute_knn_votes
from tracesift.llm.kernels.block_max import BLOCK_SIZE, BlockMaxIndex
from tracesift.llm.kernels.shingles import flag_near_duplicates, iter_shingle_sets
from tracesift.llm.queries import toxicity_scores
from tracesift.llm.toxicity import (
    ToxicityConfig,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_index_matches_brute_force_and_skips_blocks():
    rng = np.random.default_rng(1)
    matrix = (rng.random((4000, 40)) < 0.08) * rng.choice(
        [1.0, 2.0, 16.0], (4000, 40), p=[0.6, 0.37, 0.03]
    )
    examples, terms = np.nonzero(matrix)
    index = BlockMaxIndex(terms, examples, matrix[examples, terms], 41)
    for _ in range(50):
        query = np.sort(rng.choice(40, 3, replace=False))
        dot_products = matrix[:, query] @ [1.0, 2.0, 0.5]
        top_ids, scores = index.search(query, np.array([1.0, 2.0, 0.5]), 7)
        assert top_ids.tolist() == np.argsort(-dot_products, kind="stable")[:7].tolist()
        assert scores.tolist() == dot_products[top_ids].tolist()
    assert index.blocks_scored < 50 * 4000 / BLOCK_SIZE / 4
    assert len(index.search(np.array([40]), np.array([1.0]), 7)[0]) == 0


def test_evidence_matches_exact_cosine_nearest_neighbours(spark):
    texts = [*(prose(seed, 25, "abcÉ") for seed in range(60)), "“abc”—ABCAB, cab!"]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    docs = create_documents_df(spark, enumerate(texts))
    model = fit_toxicity_model(
        docs,
        create_df(spark, labels, LABELS_SCHEMA),
        ToxicityConfig(neighbours=4, min_lift=None),
    )

    doc_words = [re.findall(r"\w+", text.lower()) for text in texts]
    vocabulary = {word for words in doc_words[:40] for word in words}
    term_counts = [
        Counter(word if word in vocabulary else "all others" for word in words)
        for words in doc_words
    ]
    doc_freqs = Counter(term for terms in term_counts for term in terms)
    idf = {
        term: 1 + math.log((1 + len(texts)) / (1 + doc_freq))
        for term, doc_freq in doc_freqs.items()
    }
    weights = [
        {term: (1 + math.log(count)) * idf[term] for term, count in terms.items()}
        for terms in term_counts
    ]
    matrix = np.array([[vector.get(term, 0) for term in idf] for vector in weights])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    for row in collect_as_dicts(with_toxicity(docs, model)):
        cosines = matrix[:40] @ matrix[row["doc_id"]]
        assert [neighbour["cosine"] for neighbour in row["evidence"]] == pytest.approx(
            sorted(cosines, reverse=True)[:4]
        )
        assert all(
            cosines[neighbour["doc_id"]] == pytest.approx(neighbour["cosine"])
            for neighbour in row["evidence"]
        )


def test_handles_edge_cases_and_many_toxic_near_duplicates(spark):
    # The insults are synthetic.
    insults = ["zorbag", "quixlump", "fnargle"]
    toxic_texts = [
        f"{prose(seed, 40)} {insults[seed % 3]} {insults[seed % 2]}"
        for seed in range(30)
    ]
    clean_texts = [prose(seed, 40) for seed in range(100, 220)]
    shared_text = prose(7000, 300)
    near_duplicates = [f"{shared_text} zorbag {number}" for number in range(60)]
    rows = [
        *enumerate([*toxic_texts, *near_duplicates, *clean_texts, *EDGE_CASE_TEXTS]),
        (None, "zorbag"),
        (3, toxic_texts[3]),
    ]
    labels = [
        *((doc_id, int(doc_id < 90)) for doc_id in range(len(rows))),
        (0, 0),
        (100, None),
        (None, 1),
    ]
    model = fit_toxicity_model(
        create_documents_df(spark, rows, ["toxic", "sketch"]),
        create_df(spark, labels, LABELS_SCHEMA),
    )

    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, shared_text]),
        (None, "fine"),
        (None, "fine"),
    ]
    docs = create_documents_df(
        spark, [*clean_rows, (50, prose(1, 30_000) + " ZORBAG!")], ["score", "doc"]
    )
    assert_rows_equal(
        drop_toxic(docs, model, 0.7), [(*row, "extra", "extra") for row in clean_rows]
    )


def test_shared_footer_does_not_cause_false_near_duplicates(spark):
    # The insult and the footer are synthetic.
    footer = prose(5000, 60)
    texts = [
        f"{prose(seed, 20)} {'zorbag' if seed < 20 else 'fine'} {footer}"
        for seed in range(100)
    ]
    rows = list(enumerate([*texts, *(f"{text} again" for text in texts)]))
    labels = [(doc_id, int("zorbag" in text)) for doc_id, text in rows]
    model = fit_toxicity_model(
        create_documents_df(spark, rows), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert model.examples["doc_id"].to_pylist() == list(range(100))
    unseen = [
        (1, f"{prose(900, 20)} fine {footer}"),
        (2, f"{prose(901, 20)} zorbag {footer}"),
    ]
    assert_rows_equal(
        drop_toxic(create_documents_df(spark, unseen), model, 0.7), unseen[:1]
    )


def test_near_duplicate_flags_in_bucket_match_brute_force():
    texts = [
        f"{prose(seed % 40, seed % 13)} {prose(seed % 3 + 50, 44)}"
        for seed in range(300)
    ]
    retained_sets, expected = [], []
    for words in map(str.split, texts):
        shingles = {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
        expected.append(
            any(
                5 * len(shingles & other) >= 4 * len(shingles | other)
                for other in retained_sets
            )
        )
        retained_sets += [] if expected[-1] else [shingles]
    assert 10 < len(retained_sets) < 290
    assert (
        flag_near_duplicates(list(iter_shingle_sets(pa.array(texts)))).tolist()
        == expected
    )


@pytest.mark.parametrize("insulting", [0, 20])
def test_out_of_vocabulary_text_matches_its_toxic_example(spark, insulting):
    # The insult is synthetic.
    texts = [
        prose(seed, 40) + " zorbag" * (0 < seed <= insulting) for seed in range(80)
    ]
    labels = [(doc_id, int(doc_id <= insulting)) for doc_id in range(80)]
    model = fit_toxicity_model(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert model.vocabulary.to_pylist() == ["zorbag"] * bool(insulting)
    docs = create_documents_df(spark, [*enumerate(texts), (100, texts[0]), (101, None)])
    assert_rows_equal(
        drop_toxic(docs, model, 0.7).select("doc_id"),
        zip([*range(insulting + 1, 80), 101]),
    )


def test_fallback_index_is_searched_in_bounded_partitions(spark):
    texts = [*(prose(seed, 30, "abcd") for seed in range(70)), "", None]
    docs = create_documents_df(
        spark, [*enumerate(texts), (None, texts[0])], ["key", "doc"]
    )
    labels = create_df(
        spark,
        [(doc_id, int(doc_id == 0)) for doc_id in [*range(60), 70]],
        LABELS_SCHEMA,
    )
    unpartitioned, partitioned = (
        fit_toxicity_model(docs, labels, ToxicityConfig(max_postings=limit))
        for limit in (100_000, 400)
    )
    sizes = (
        partitioned.fallback.index.examples.selectExpr("part", "size(terms) AS size")
        .groupBy("part")
        .sum("size")
    )
    assert partitioned.fallback.index.parts > 3 and all(
        size < 430 for _, size in sizes.collect()
    )

    expected = {
        row["doc_id"]: row
        for row in collect_as_dicts(with_toxicity(docs, unpartitioned))
    }
    actual = collect_as_dicts(with_toxicity(docs, partitioned))
    assert len(actual) == len(expected) and expected[None]["evidence"][0]["doc_id"] == 0
    for row in actual:
        assert row == expected[row["doc_id"]] | {
            "score": pytest.approx(expected[row["doc_id"]]["score"])
        }


def test_search_stops_early_only_without_toxic_neighbours(spark):
    docs = create_documents_df(
        spark, [(seed, prose(seed, 30, "abcd")) for seed in range(500)]
    )
    labels = create_df(
        spark, [(doc_id, int(doc_id < 2)) for doc_id in range(400)], LABELS_SCHEMA
    )
    index = fit_toxicity_model(
        docs, labels, ToxicityConfig(max_postings=2000)
    ).fallback.index
    texts = docs.selectExpr("doc_id AS key", "text", "0 AS own_rank")
    exhaustive_votes, pruned_votes = (
        compute_knn_votes(texts, replace(index, base_rate=rate), 15)
        .orderBy("key")
        .collect()
        for rate in (1.0, 1e-5)
    )
    stopped_early = [
        (full, pruned)
        for full, pruned in zip(exhaustive_votes, pruned_votes, strict=True)
        if full.voters != pruned.voters
    ]
    assert len(stopped_early) > 250 and any(
        neighbour.toxic for row in pruned_votes for neighbour in row.voters
    )
    assert all(
        pruned.vote < NEGLIGIBLE_VOTE
        and not any(neighbour.toxic for neighbour in full.voters)
        for full, pruned in stopped_early
    )


@pytest.mark.parametrize("rows, labels", [([], [(1, 1)]), ([(1, "a"), (2, None)], [])])
def test_empty_tables(spark, rows, labels):
    docs = create_documents_df(spark, rows)
    scored = with_toxicity(
        docs, fit_toxicity_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert_rows_equal(scored, [(*row, 0.0, []) for row in rows])


def test_held_out_accuracy_and_calibration(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    }
    rows = collect_as_dicts(toxicity_scores(spark, str(data_root / "sf0.1")))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    confusion_matrix = Counter(
        (labels[row["doc_id"]], row["predicted"]) for row in held_out
    )
    # Recall is limited: about one toxic document in fifteen is corrupted so that none of its abusive words remain.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
    assert (
        np.mean([(row["score"] - labels[row["doc_id"]]) ** 2 for row in held_out])
        < 0.015
    )
