import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, collect_as_dicts
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, prose, create_df
from tracesift.llm.language import fit_language_model, with_language
from tracesift.llm.queries import predicted_languages

LABELLED_SCHEMA = "text string, lang string"

# Two synthetic languages with overlapping alphabets.
TRAINING_ROWS = [
    *((prose(seed, 60, "abcdeé"), "xa") for seed in range(3)),
    *((prose(seed, 60, "cdefghñ"), "xb") for seed in range(3)),
    *[("ab", "xa")] * 2,
    ("", "xb"),
]


def expected_code_length(text: str, training_texts: list[str], order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for length in range(min(pos, order) + 1):
                counts_by_context[data[pos - length : pos]][byte] += 1
    data, bits = text.encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for length in range(min(pos, order), -1, -1):
            if counts := counts_by_context[data[pos - length : pos]]:
                total = sum(
                    count for value, count in counts.items() if value not in excluded
                ) + len(counts)
                bits += math.log2(total / (counts[byte] or len(counts)))
                excluded |= set(counts)
                if counts[byte]:
                    break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm_coder(spark, order):
    model = fit_language_model(
        create_df(
            spark, [*TRAINING_ROWS, (None, "xc"), ("zzz", None)], LABELLED_SCHEMA
        ),
        order=order,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "12 34!",
        "cd",
        "dec dec",
        TRAINING_ROWS[0][0],
        prose(9, 30, "abcdeé"),
        prose(9, 30, "cdefghñ"),
    ]
    rows = [*enumerate(texts), (None, "abc"), (None, "abc")]
    expected = []
    for doc_id, text in rows:
        if not any(map(str.isalpha, text or "")):
            expected.append((doc_id, text, "und", 0.0, None))
            continue
        bits = {
            lang: expected_code_length(
                text,
                [sample for sample, label in TRAINING_ROWS if label == lang],
                order,
            )
            for lang in ("xa", "xb")
        }
        best_lang = min(bits, key=bits.get)
        expected.append(
            (
                doc_id,
                text,
                best_lang,
                1
                / sum(
                    2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
                ),
                bits[best_lang],
            )
        )
    assert_rows_equal(
        with_language(create_documents_df(spark, rows, ["score", "lang_pred"]), model),
        expected,
    )


def test_partitioned_model_returns_exact_code_lengths(spark):
    model = fit_language_model(
        create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_grams=300
    )
    rows = list(
        enumerate(["c", "zebra", prose(9, 30, "abcdeé"), prose(9, 30, "cdefghñ")])
    )
    expected = [(None, "und", None)]
    for doc_id, text in rows:
        bits = {
            lang: expected_code_length(
                text, [sample for sample, label in TRAINING_ROWS if label == lang], 3
            )
            for lang in ("xa", "xb")
        }
        expected.append((doc_id, min(bits, key=bits.get), min(bits.values())))
    predictions_df = with_language(
        create_documents_df(spark, [*rows, (None, None)], ["bits"]), model
    )
    assert_rows_equal(predictions_df.select("doc_id", "lang_pred", "bits"), expected)


def test_partitioned_model_does_not_truncate_long_text(spark):
    model = fit_language_model(
        create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_grams=300
    )
    assert (
        model.counts.count()
        == fit_language_model(
            create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA)
        ).counts.count()
        > 300
    )
    mixed_text = prose(1, 50, "abcdeé") * 7000 + prose(1, 50, "cdefghñ") * 14_000
    assert_rows_equal(
        with_language(create_documents_df(spark, [(1, mixed_text)]), model).select(
            "lang_pred"
        ),
        [("xb",)],
    )


@pytest.mark.parametrize(
    "training, verdict",
    [([("same", "b"), ("same", "a")], ("a", 0.5)), ([], ("und", 0.0))],
)
def test_handles_ties_and_empty_inputs(spark, training, verdict):
    model = fit_language_model(create_df(spark, training, LABELLED_SCHEMA))
    assert_rows_equal(
        with_language(create_documents_df(spark, [(1, "same")]), model).select(
            "lang_pred", "score"
        ),
        [verdict],
    )
    assert with_language(create_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = collect_as_dicts(predicted_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.95
