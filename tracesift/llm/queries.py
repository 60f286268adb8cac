"""Queries that run each operator on a full table in a data directory, reducing large outputs to counts and digests."""

import hashlib
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, expr, sha2

from tracesift.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tracesift.llm.chat import (
    to_reply_chains,
    format_reply_trees,
    parse_formatted_conversations,
)
from tracesift.llm.decontamination import with_contamination
from tracesift.llm.graph_search import search_graph
from tracesift.llm.kernels.arrays import list_view
from tracesift.llm.language import fit_language_model, with_language
from tracesift.llm.neighbour_graph import build_graph
from tracesift.llm.repeats import with_repeats_removed
from tracesift.llm.sharding import write_shards
from tracesift.llm.simhash import near_duplicate_groups
from tracesift.llm.tables import is_held_out, read_documents, read_table
from tracesift.llm.token_files import read_token_files, write_token_files
from tracesift.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from tracesift.session import new_scratch_path

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
QUERY_ID_STRIDE = 100
NUM_NEIGHBOURS = 10
TOXICITY_THRESHOLD = 0.7


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards of equal row counts and return each one's shard and slot as written."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "shards"),
        NUM_SHARDS,
        ["doc_id"],
    )
    return shards.selectExpr(
        "doc_id",
        f"coalesce(octet_length(text), 0) + {RECORD_OVERHEAD_BYTES}L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    vocabulary = load_bpe_vocabulary(tokenizer_dir)
    return with_token_digests(
        encode_texts(read_documents(spark, data_dir), vocabulary), vocabulary
    ).drop("ids")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings in a k-NN graph and find the ten nearest neighbours for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    graph = build_graph(embeddings, max_k=NUM_NEIGHBOURS)
    neighbours = search_graph(
        graph, embeddings.where(col("vec_id") % QUERY_ID_STRIDE == 0), NUM_NEIGHBOURS
    )
    return neighbours.withColumnRenamed("distance", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in passages of 50+ bytes that occur in an earlier document, and hash the rest."""
    return with_repeats_removed(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched word count, matched items and a contamination flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the documents that aren't held out."""
    docs = read_documents(spark, data_dir)
    predicted = with_language(
        docs.select("doc_id", "text"), fit_language_model(docs.where(~is_held_out()))
    )
    return predicted.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def huffman_token_stream(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to Huffman-coded files, read them back, and return each document's position and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE)
    write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_file, END_ID
    )
    tokens = read_token_files(spark, output_dir)
    return tokens.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity by a k-NN vote over the labelled documents that aren't held out."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = with_toxicity(docs, train_toxicity_model(docs, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash the parsed turns and the text selected by the loss mask."""
    conversations = parse_formatted_conversations(
        format_reply_trees(to_reply_chains(turns))
    )
    return conversations.withColumn("loss", array_join("loss_texts", "")).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, one -> concat(one.role, '\n', one.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    return fit_toxicity_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.from_rank_file(_resolve_tokenizer_path(tokenizer_dir, RANK_FILE))


def with_token_digests(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the token count and SHA-256 digests of the token `ids` and the decoded bytes."""
    return encoded.select(
        "*",
        expr("bigint(size(ids)) AS n_tokens"),
        arrow_udf(_sha256_of_ids, "string")("ids").alias("ids_sha256"),
        sha2(decode_tokens(encoded.sparkSession, "ids", vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _sha256_of_ids(id_lists: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each id list, serialized as little-endian uint32."""
    ids, offsets = list_view(id_lists)
    data = ids.astype("<u4").data
    return pa.array(
        [
            hashlib.sha256(data[start:stop]).hexdigest()
            for start, stop in pairwise(offsets)
        ],
        pa.string(),
    )
