import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_dataframes_equal, collect_as_dicts
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df
from tracesift.llm.queries import shuffled_shards
from tracesift.llm.sharding import assign_shards, write_shards


def assert_shards_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    sizes = Counter(row["shard"] for row in rows)
    assert set(sizes) <= set(range(num_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots


def test_edge_case_rows_get_slots_and_files_are_sorted_by_slot(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        (5, "same id"),
        *[(99, "repeated")] * 9,
    ]
    docs_df = create_documents_df(
        spark, rows, ["shard", "slot", "bucket", "draw", "record", "position", "a.b"]
    )
    written_rows = collect_as_dicts(
        write_shards(
            docs_df, str(tmp_path / "shards"), 4, ["doc_id"], bucket_bytes=2000
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        rows
    )
    assert {(row["bucket"], row["a.b"]) for row in written_rows} == {("extra", "extra")}
    assert_shards_balanced_and_contiguous(written_rows, 4)
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(len(slots)))


def test_shuffle_is_uniform_and_deterministic_for_a_given_seed(spark):
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "'one text for all' AS text")

    def shard_with_seed(df, seed):
        return assign_shards(df, 5, ["doc_id"], seed=seed, bucket_bytes=30_000)

    sharded_df = shard_with_seed(docs_df, 1)
    assert_dataframes_equal(sharded_df, shard_with_seed(docs_df.repartition(7), 1))
    shard_by_doc_id = {
        row["doc_id"]: row["shard"] for row in collect_as_dicts(sharded_df)
    }
    contingency_table = Counter(
        (doc_id // 600, shard) for doc_id, shard in shard_by_doc_id.items()
    )
    assert (
        len(contingency_table) == 25
        and sum((count - 120) ** 2 / 120 for count in contingency_table.values()) < 40
    )
    assert (
        sum(
            shard_by_doc_id[row["doc_id"]] == row["shard"]
            for row in collect_as_dicts(shard_with_seed(docs_df, 2))
        )
        < 700
    )

    plan = (
        sharded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert not any(
        node in plan
        for node in (
            "Python",
            "Pandas",
            "InArrow",
            "rangepartitioning",
            "hashpartitioning",
        )
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    rows = collect_as_dicts(
        assign_shards(
            create_documents_df(spark, [(doc_id, "x") for doc_id in range(count)]),
            40,
            ["doc_id"],
        )
    )
    assert len({row["shard"] for row in rows}) == count and all(
        row["slot"] == 0 for row in rows
    )


def test_query_returns_every_document(spark, sample_dir):
    rows = collect_as_dicts(shuffled_shards(spark, sample_dir))
    assert_shards_balanced_and_contiguous(rows, 40)
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
