"""Tests for tables, the CSV dialect, feeds, and maintenance of the signature store and catalog."""

import random
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, assert_dataframes_equal
from tests.made_up import (
    EDGE_CASE_TEXTS,
    START_TIME,
    create_arrow_table,
    time_at,
    create_input_df,
    make_record,
    make_signature_row,
)
from tests.stops import get_file_mtimes, crash_before_commit, stop_before_move
from tracesift.jobs.catalog import Catalog
from tracesift.jobs.maintenance import backfill, compact, purge
from tracesift.plans import store_sql
from tracesift.schema import LOG_FIELDS, LOG_MESSAGES_SCHEMA, LOG_RECORDS_SCHEMA
from tracesift.session import SPLIT_BYTES, overridden
from tracesift.sources.feeds import Feed, parse_kafka_records
from tracesift.sources.formats import CSV
from tracesift.sources.inputs import read_input
from tracesift.sources.old_archive import read_old_archive, recover_records
from tracesift.sources.store import SignatureStore, to_store_schema, read_snapshot
from tracesift.sources.tables import AppendOnlyTable, list_retired_dirs


@pytest.fixture
def store(spark, tmp_path) -> SignatureStore:
    return SignatureStore(spark, str(tmp_path / "a store"))


def create_stored_df(spark, *rows):
    return to_store_schema(create_input_df(spark, "signature_rows", rows))


def ledger(spark, **batches):
    rows = [
        {"batch_id": batch, "detector": name, "consumed_at": START_TIME}
        for name in batches
        for batch in batches[name]
    ]
    return create_input_df(spark, "detector_ledger", rows)


def read_row_ids_with_pyarrow(store) -> list[int]:
    return sorted(pq.read_table(store.path)["row_id"].to_pylist())


def test_append_is_atomic_and_idempotent(spark, store):
    with crash_before_commit("a store"):
        store.append_rows("first", create_stored_df(spark, make_signature_row(1)))
    assert read_snapshot(spark, store.path).isEmpty()
    store.append_rows("first", create_stored_df(spark, make_signature_row(2)))
    snapshot_df = read_snapshot(spark, store.path)
    store.append_rows("first", create_stored_df(spark, make_signature_row(3)))
    store.append_rows("second", create_stored_df(spark, make_signature_row(4)))
    assert_rows_equal(snapshot_df.select("row_id"), [(2,)])
    assert read_row_ids_with_pyarrow(store) == [2, 4]


def test_csv_round_trip_is_lossless_and_append_preserves_existing_files(
    spark, tmp_path
):
    rng = random.Random(2)
    alphabet = [*'"\\,\n\r \t#\x00\ufeff\u2028é😀', '""', "\r\n", "null", "\\N"]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 100_000,
        *("".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in range(3000)),
    ]
    timestamps = [
        None,
        datetime(1970, 1, 1),
        datetime(1, 1, 2),
        datetime(9999, 12, 30),
        time_at(5400.000001),
    ]
    rows = [
        make_record(
            n, n, logged_at=rng.choice(timestamps), message=text, stack_trace_13=text
        )
        for n, text in enumerate(texts)
    ]
    archive = AppendOnlyTable(spark, str(tmp_path / "archive"), LOG_RECORDS_SCHEMA, CSV)
    archive.write("first", create_input_df(spark, "log_records", rows))
    mtimes_before = get_file_mtimes(tmp_path)
    archive.write("second", create_input_df(spark, "log_records", rows[:20]))
    assert_dataframes_equal(
        archive.read(), create_input_df(spark, "log_records", rows + rows[:20])
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()


def test_backfill_overwrites_only_affected_batches(spark, store, tmp_path):
    stores = [store, SignatureStore(spark, str(tmp_path / "csv"), CSV)]
    backfill(
        create_input_df(
            spark,
            "log_records",
            [
                make_record(1, 0),
                make_record(2, 120),
                make_record(3, 130, log_level="WARN"),
            ],
        ),
        stores,
    )
    for _ in range(2):
        backfill(
            create_input_df(
                spark,
                "log_records",
                [make_record(5, 121), make_record(4, 239), make_record(6, 240)],
            ),
            stores,
        )
    assert_rows_equal(store.read().select("row_id", "number"), [(1, 1), (4, 2), (6, 1)])
    assert_dataframes_equal(stores[1].read(), store.read())


def test_purge_keeps_unconsumed_rows_and_concurrent_appends_without_rewriting_files(
    spark, store, tmp_path
):
    initial_df = create_stored_df(
        spark, *(make_signature_row(batch, batch) for batch in range(5))
    )
    store.append_rows("old", initial_df)
    ledger_df = ledger(
        spark, digest=[0, 1, 1, 3, 4, 9], outliers=[0, 2, 4, 9], trial=[3]
    )
    retained_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(store.path).items()
        if path.parent.name != "last_batch=0"
    }
    original_retire = store.retire

    def append_then_retire(*args):
        store.append_rows(
            "new",
            create_stored_df(spark, make_signature_row(5, 5), make_signature_row(6, 4)),
        )
        original_retire(*args)

    with mock.patch.object(store, "retire", append_then_retire):
        purge(store, ledger_df)
    assert read_row_ids_with_pyarrow(store) == [1, 2, 3, 4, 5, 6]
    assert retained_mtimes.items() < get_file_mtimes(store.path).items()
    retired_files = [
        file
        for folder in list_retired_dirs(spark, str(tmp_path))
        for file in Path(folder).rglob("*.parquet")
    ]
    assert [file.parent.name for file in retired_files] == ["last_batch=0"]

    purge(store, ledger_df)
    mtimes_before = get_file_mtimes(tmp_path)
    purge(store, ledger_df)
    store.append_rows("old", initial_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "stop_at", ["/pending/compact", "/retired/last_batch=2", "a store/last_batch=3"]
)
def test_compaction_recovers_from_crash_and_is_idempotent(spark, store, stop_at):
    rows = [make_signature_row(n, n // 3, message="same") for n in range(12)] + [
        make_signature_row(20, 0, 2, message="same")
    ]
    store.append_rows("loaded", create_stored_df(spark, *rows))
    assert len(store.read().inputFiles()) >= 4
    with stop_before_move(stop_at):
        compact(store)
    assert sorted(row.row_id for row in store.read().collect()) in (
        [*range(12), 20],
        [0, 3, 6, 9, 20],
    )
    for _ in range(2):
        compact(store)
        assert read_row_ids_with_pyarrow(store) == [0, 3, 6, 9, 20]
        assert len(store.read().inputFiles()) == 1


def test_batches_can_be_replaced_and_purged_after_compaction(spark, store):
    store.append_rows(
        "loaded",
        create_stored_df(
            spark, *(make_signature_row(batch, batch) for batch in range(6))
        ),
    )
    compact(store, file_rows=3)
    assert store.keys() == [2, 5]
    store.replace_batches(
        "revised", create_stored_df(spark, make_signature_row(11, 1)), [1]
    )
    purge(store, ledger(spark, digest=[5], outliers=[5]))
    assert read_row_ids_with_pyarrow(store) == [0, 2, 3, 4, 11]


@pytest.mark.parametrize(
    "batch_ids, read_again", [([0, 1, 2], []), ([0, 1, 2, 3], ["last_batch=5"])]
)
def test_replace_batches_rereads_only_partially_replaced_partitions(
    spark, store, batch_ids, read_again
):
    store.replace_batches(
        "loaded",
        create_stored_df(
            spark, *(make_signature_row(batch, batch) for batch in range(9))
        ),
        range(9),
        3,
    )
    with mock.patch.object(store, "replace", wraps=store.replace) as replace_spy:
        store.replace_batches(
            "revised", create_stored_df(spark, make_signature_row(11, 1)), batch_ids
        )
    assert [
        uri.split("/")[-2] for uri in replace_spy.call_args.args[1].inputFiles()
    ] == read_again
    assert read_row_ids_with_pyarrow(store) == [*range(len(batch_ids), 9), 11]


def test_catalog_merges_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    records_df = read_input(spark, awkward_dir, "log_records")
    catalog.start_from(read_input(spark, awkward_dir, "signature_rows"))
    catalog.merge_days(records_df.where("arrived_at >= '2025-03-10T00:00:00Z'"))
    with stop_before_move("/catalog/status=kept"):
        catalog.merge_days(records_df)
    for _ in range(2):
        catalog.merge_days(records_df)
    assert_matches_sql(catalog.read(), store_sql.CATALOG, awkward_dir)


def test_kafka_options():
    feed = Feed(
        "kafka://one.test:9092,two.test:9092?startingOffsets=earliest",
        "web, job,",
        group="ops",
        readers=4,
    )
    assert feed.kafka_options() == {
        "kafka.bootstrap.servers": "one.test:9092,two.test:9092",
        "subscribe": "job,web",
        "startingOffsets": "earliest",
        "groupIdPrefix": "ops",
        "minPartitions": "4",
    }
    with pytest.raises(ValueError, match="topic"):
        Feed("kafka://one.test:9092").kafka_options()


def test_kafka_records_get_unique_ids(spark):
    partition_offsets = [("job", 0, 0), ("job", 1, 0), ("web", 0, 0), ("job", 0, 1)]
    records_df = spark.createDataFrame(
        partition_offsets, "topic string, partition int, offset bigint"
    ).selectExpr(
        "*",
        "binary('h.test') AS key",
        "binary('é') AS value",
        "timestamp_seconds(0) AS timestamp",
    )
    ids = [(0, "job"), (1, "job"), (10_000, "web"), (20_000, "job")]
    expected = [
        (message_id, topic, "h.test", datetime(1970, 1, 1), "é")
        for message_id, topic in ids
    ]
    assert_rows_equal(
        parse_kafka_records(records_df, ["job", "web"], LOG_MESSAGES_SCHEMA), expected
    )


def test_legacy_archive_layout_is_inferred_per_file(spark, tmp_path):
    # These files, including the one corrupt line, are synthetic test data.
    time = "2025-03-09 01:00:00.000"
    (tmp_path / "plain.csv").write_text(
        f'{time},ERROR,"disk full,\nagain",main,x.Io,at a.B.c\n'
    )
    (tmp_path / "extra.csv").write_text(
        f",{time},WARN,slow call,7,r-1,x.Slow: 5s,at a.B.c,at d.E.f,tag\noops,,,,,,,,,\n"
    )
    (tmp_path / "short.csv").write_text(f"{time},user left,t-1\n")
    frames = ",".join(f"at f.F.f{depth}" for depth in range(2, 14))
    (tmp_path / "wide.csv").write_text(
        f"{'x,' * 70}{time},INFO,all is there,main,x.Wide,{frames}\n"
    )
    records_df = recover_records(read_old_archive(spark, str(tmp_path)))
    assert_rows_equal(
        records_df.select(
            "status", *LOG_FIELDS[:4], "stack_trace_03", "stack_trace_04"
        ),
        [
            ("doubtful", "ERROR", "main", "disk full,\nagain", "x.Io", None, None),
            ("doubtful", "WARN", "7", "slow call", "x.Slow: 5s", "at d.E.f", None),
            ("doubtful", None, "t-1", "user left", None, None, None),
            (
                "recovered",
                "INFO",
                "main",
                "all is there",
                "x.Wide",
                "at f.F.f3",
                "at f.F.f4",
            ),
            ("no_log_fields", None, None, None, None, None, None),
        ],
    )


def test_compaction_sorts_large_partition_in_multiple_tasks(spark, store, monkeypatch):
    monkeypatch.setattr("tracesift.jobs.maintenance.SORTED_ROWS", 100)
    store.append_rows(
        "loaded",
        create_stored_df(
            spark, *(make_signature_row(row_id, row_id % 10) for row_id in range(250))
        ),
    )
    compact(store)
    assert store.keys() == [9] and read_row_ids_with_pyarrow(store) == list(range(250))
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(store.path).rglob("*.parquet")
    ]
    assert len(row_counts) == 3 and max(row_counts) <= 100


def test_backfill_parallelism_scales_with_archive_size(spark, store, tmp_path):
    records = [
        make_record(number, 0, multi_thread_id=f"thread {number}")
        for number in range(400)
    ]
    pq.write_table(
        create_arrow_table("log_records", records),
        tmp_path / "log_records.parquet",
        row_group_size=20,
    )
    split_bytes = (tmp_path / "log_records.parquet").stat().st_size // 20
    settings = {
        SPLIT_BYTES.setting: str(split_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings), mock.patch.object(
        store, "replace_batches", wraps=store.replace_batches
    ) as replace_spy:
        backfill(read_input(spark, str(tmp_path), "log_records"), [store])
    assert replace_spy.call_args.args[1].rdd.getNumPartitions() == 20
    assert read_row_ids_with_pyarrow(store) == list(range(400))
