"""Small input tables for the tests. All hosts, addresses, messages and malformed payloads are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import bucket
from tracesift.schema import INPUT_SCHEMAS, LOG_FIELDS, TRACE_FIELDS

# 02:00 on this date falls in the DST gap of the test session's time zone.
START_TIME = datetime(2025, 3, 9, 1, 0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

EDGE_CASE_TEXTS = [
    *(None, "", " ", "null", " padded\t", "A..b."),
    *('a "quoted", line\\', "two\r\nlines\n", "cr\ralone", "ÄÖ\xa0É 😀"),
]
WORDS = "pool link cache disk queue ticket lock index shard token frame batch".split()
HEADERS = [
    "2025-03-09 01:00:00.000 ERROR [main] EXP-007 failed",
    "2025-03-09 01:00:00.000 WARN [] ",
    "2025-03-09 01:00:00.000 INFO [a [b] c] with\nbreak ",
]
NON_HEADER_LINES = [
    None,
    "",
    "EXP- ",
    "exp-",
    "REGEXP-x EXP-12a",
    "ＥＸＰ-1",
    "2025-03-09 01:00:00.000 WARN [t]",
]
BAD_PAYLOADS = [
    None,
    "",
    " \n",
    "{}",
    "[]",
    "[1, 2]",
    "42",
    '"text"',
    "null",
    "plain",
    '{"message": "c',
    '{"x": true}',
]


def time_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def timestamp_str_at(seconds: float) -> str:
    return time_at(seconds).isoformat(" ", "milliseconds")


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def deliver(directory: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write a new Parquet file to a streaming source directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def make_record(record_id: int, seconds: float, **fields) -> dict:
    defaults = {
        "logged_at": time_at(seconds),
        "log_level": "ERROR",
        "multi_thread_id": "main",
        "stack_trace_01": "x.Boom",
    }
    return {
        "record_id": record_id,
        "arrived_at": time_at(seconds),
        **defaults,
        **fields,
    }


def make_message(message_id: int, seconds: float, payload, topic: str = "web") -> dict:
    text = json.dumps(payload) if isinstance(payload, dict | list) else payload
    return {
        "message_id": message_id,
        "topic": topic,
        "host": "h.test",
        "arrived_at": time_at(seconds),
        "payload": text,
    }


def make_console_line(
    line_id: int,
    seconds: float,
    text: str | None,
    host: str | None = "h.test",
    topic: str = "web",
) -> dict:
    return {
        "line_id": line_id,
        "topic": topic,
        "host": host,
        "arrived_at": time_at(seconds),
        "line_text": text,
    }


def make_signature_row(
    row_id: int, batch_id: int = 0, number: int = 1, **fields
) -> dict:
    defaults = {
        "message": f"failure {row_id}",
        "stack_trace_01": "x.Boom",
        "stack_trace_02": "at x.Y.z",
    }
    keys = {
        "row_id": row_id,
        "batch_id": batch_id,
        "date_time": timestamp_str_at(120 * batch_id),
        "number": number,
    }
    return {
        **keys,
        "log_level": "ERROR",
        "multi_thread_id": "main",
        **defaults,
        **fields,
    }


ENDPOINTS = [
    {"endpoint_id": endpoint_id, "protocol": protocol, "endpoint": endpoint}
    for endpoint_id, (protocol, endpoint) in enumerate(
        [
            ("email", "a@alerts.test"),
            ("email", "a@alerts.test"),
            ("email", "b@alerts.test"),
            ("email", None),
            ("EMAIL", "c@alerts.test"),
            ("sms", "+999-555-0100"),
        ]
    )
]


def _generate_record_fields(rng: random.Random) -> dict:
    """Generate the fields of one log record. About a third of the records are identical, simulating a crash loop."""
    if rng.random() < 1 / 3:
        return dict(
            zip(
                LOG_FIELDS,
                ["ERROR", "main", "loop 1", "x.Loop", "at x.Loop.run", "at x.Main.go"],
            )
        )
    words = " ".join(rng.choices(WORDS, k=rng.choice([1, 2, 3, 30])))
    return {
        "log_level": rng.choice(["ERROR"] * 6 + ["error ", None]),
        "multi_thread_id": rng.choice(["main", "t-1", "t-2", "", None]),
        "message": rng.choice(
            [f"{words} {rng.randrange(30)}"] * 3 + [rng.choice(EDGE_CASE_TEXTS)]
        ),
        "stack_trace_01": rng.choice(["x.Sql", "x.Sql", "x.Io", "x.Io", "", None]),
        **{
            name: rng.choice(["\tat x.A.b"] * 7 + ["at x.C.d", "", None])
            for name in (*TRACE_FIELDS[1:3], TRACE_FIELDS[-1])
        },
    }


def _generate_records(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in rng.sample(range(-500, 10**6), 500):
        seconds = rng.choice([0, 120, 240, 3600, 3720, 7200, 86400])
        seconds += rng.choice([0, 0, 30, 119.999999, rng.random() * 120])
        lag = rng.choice([0, 0, 1.5, 600, 600.000001, -600, -601, 20000, -3.2e7, 1.8e9])
        logged_at = rng.choice([time_at(seconds - lag)] * 9 + [None])
        host = rng.choice(["a.test"] * 3 + ["b.test", "", None])
        rows.append(
            make_record(
                record_id,
                seconds,
                logged_at=logged_at,
                host=host,
                **_generate_record_fields(rng),
            )
        )
    for i, original in enumerate(rng.choices(rows[:25], k=60)):
        delay = timedelta(
            seconds=rng.choice([0, 5, 3000, 3600, 3600.000001, 6000, 9000])
        )
        rows.append(
            {
                **original,
                "record_id": 2 * 10**6 + i,
                "arrived_at": original["arrived_at"] + delay,
            }
        )
    rows += [
        make_record(
            3 * 10**6 + n, 7200 + n, stack_trace_01=None, message=f"user {n} left"
        )
        for n in range(4)
    ]
    rows.append(make_record(4 * 10**6, 10, host="no-clock.test", logged_at=None))
    return rows + rng.choices(rows, k=30)


def _generate_messages(rng: random.Random) -> list[dict]:
    def generate_payload():
        unknown_fields = {"context": {"message": "inner"}, "tags": [], "Message": 1.5}
        extra_fields = rng.choice([{}, {}, {"multi_thread_id": 7}, unknown_fields])
        record = {
            name: value
            for name, value in _generate_record_fields(rng).items()
            if value is not None or rng.random() < 0.5
        } | extra_fields
        return rng.choice(
            [record] * 6
            + [
                json.dumps(record, indent=1),
                [_generate_record_fields(rng), {}, record],
                rng.choice(BAD_PAYLOADS),
            ]
        )

    arrival_seconds = [0, 30, 119.999999, 120, 200, 480, 500, 3600, 3700]
    ids = rng.sample(range(9999), 300)
    rows = [
        make_message(
            message_id,
            rng.choice(arrival_seconds),
            generate_payload(),
            rng.choice(["web", "job"]),
        )
        for message_id in ids
    ]
    rows += [make_message(2**62 + i, 1000, text) for i, text in enumerate(BAD_PAYLOADS)]
    return [
        *rows,
        make_message(-1, 2000, "only damage in this batch"),
        *rng.choices(rows, k=20),
    ]


def _generate_console_lines(rng: random.Random) -> list[dict]:
    def generate_line_text():
        return rng.choice(
            [
                rng.choice(HEADERS),
                rng.choice(NON_HEADER_LINES),
                *[f"\tat x.F.f{rng.randrange(9)}"] * 8,
            ]
        )

    hosts = ["a.test"] * 4 + ["b.test", "", None]
    ids = rng.sample(range(9999), 400)
    rows = [
        make_console_line(
            line_id, rng.randrange(200) / 2, generate_line_text(), rng.choice(hosts)
        )
        for line_id in ids
    ]
    marker_lines = [
        make_console_line(10**5 + n, seconds, "EXP-")
        for n, seconds in enumerate([0, 1.999999, 10, 12, 40, 66, 99.5, 200])
    ]
    return [*rows, *marker_lines, make_console_line(10**6, 204, "after an empty batch")]


def _generate_signature_rows(rng: random.Random) -> list[dict]:
    batch_ids = [0, 1, 2, 14, 15, 16, 29, 30, 31, 45, 60, 75, 200]
    rows = [
        make_signature_row(
            row_id,
            rng.choice(batch_ids),
            rng.choice([0, *[1] * 14, 2, 2, 3, 5, 120]),
            **_generate_record_fields(rng),
        )
        for row_id in rng.sample(range(-50, 9999), 260)
    ]
    rows += [
        {**row, "row_id": 10**4 + i} for i, row in enumerate(rng.choices(rows, k=25))
    ]
    rows += [
        make_signature_row(
            10**5 + n, 16, message=" ", stack_trace_01="", stack_trace_02="."
        )
        for n in range(2)
    ]
    invalid_timestamps = [
        "2025-02-30 01:00:00.000",
        "2025-03-09 01:00:00",
        "all",
        "2025-03-09 01:00:00.000\n",
    ]
    return rows + [
        make_signature_row(10**6 + n, 31, 3 * (n % 2), date_time=text)
        for n, text in enumerate(invalid_timestamps)
    ]


def _generate_ledger_entries() -> list[dict]:
    consumed_batches = {
        "digest": [0, 0, 1, 15, 45, 999],
        "outliers": [0, 2, 2, 15, 60],
        "Digest": [14],
        "trial": [1, 30],
    }
    return [
        {"batch_id": batch_id, "detector": detector, "consumed_at": START_TIME}
        for detector in consumed_batches
        for batch_id in consumed_batches[detector]
    ]


def _centres(rng: random.Random) -> list[dict]:
    centroids = {
        cluster_id: {bucket(word): rng.random() * 3 for word in rng.sample(WORDS, 4)}
        for cluster_id in (-3, 0, 2, 7)
    }
    centroids |= {1: centroids[7], 5: {bucket("loop"): 3.0}, 9: {17: 500.0}}
    return [
        {"cluster_id": cluster_id, "bucket_no": bucket_no, "weight": weight}
        for cluster_id, weights in centroids.items()
        for bucket_no, weight in weights.items()
    ]


def _generate_embeddings(rng: random.Random) -> list[dict]:
    valid = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(30)]
    invalid = [
        None,
        [],
        valid[0][:63],
        *([*valid[0][:63], value] for value in (None, float("nan"), float("-inf"))),
    ]
    vectors = [*valid, *valid[:20], *invalid]
    labels = [-1, 0, 4, None]
    return [
        {"vec_id": n, "embedding": vector, "label": rng.choice(labels)}
        for n, vector in enumerate(vectors)
    ]


def write_edge_case_tables(directory: Path, seed: int = 1) -> str:
    """Write all input tables with edge cases: nulls, duplicates, ties, hot keys and boundary timestamps."""
    rng = random.Random(seed)
    return write_tables(
        directory,
        log_records=_generate_records(rng),
        log_messages=_generate_messages(rng),
        console_lines=_generate_console_lines(rng),
        signature_rows=_generate_signature_rows(rng),
        detector_ledger=_generate_ledger_entries(),
        alert_endpoints=ENDPOINTS,
        preset_centres=_centres(rng),
        embeddings=_generate_embeddings(rng),
    )
