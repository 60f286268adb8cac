"""Check reports on small synthetic datasets against hand-computed results."""

from math import log

import pytest

from tests.brute_force import bucket
from tests.compare import assert_rows_equal
from tests.made_up import (
    START_TIME,
    time_at,
    make_console_line,
    make_record,
    make_signature_row,
    timestamp_str_at,
    write_tables,
)
from tracesift.plans import features, scoring, store

SLOW = {"stack_trace_01": "x.Slow"}
NO_TRACE = {"stack_trace_01": None}

RECORDS = [
    # One signature occurs three times in the first batch (the last just before the boundary) and only twice in the next.
    make_record(1, 0, host="a", message="disk 1 full"),
    make_record(2, 1, host="a", message="disk 2 full", logged_at=time_at(-1)),
    make_record(3, 119.999999, host="b", message="disk 2 full", logged_at=None),
    make_record(4, 120, host="a", logged_at=time_at(240)),
    make_record(5, 121, host="a"),
    # Three records whose signatures differ only by thread, and three without a stack trace.
    make_record(6, 120, host="a", **SLOW),
    make_record(7, 130, host="b", **SLOW),
    make_record(8, 130, multi_thread_id=None, **SLOW),
    *(
        make_record(9 + n, 140, host=host, message=f"user {10**n} left", **NO_TRACE)
        for n, host in enumerate(["b", "b", None])
    ),
    # An hour later, three records that differ in the third stack trace field. One was logged during the gap in arrivals.
    make_record(12, 3600, logged_at=time_at(240)),
    make_record(13, 3600),
    make_record(14, 3600, stack_trace_03=""),
]

HEADER = "2025-03-09 01:00:00.000 ERROR [main] "
LINES = [
    make_console_line(1, 0, "before any header"),
    make_console_line(2, 119, HEADER + "EXP-7 one"),
    make_console_line(3, 119, HEADER + "EXP-7 two", host=None),
    make_console_line(4, 120, "x.Late"),
    make_console_line(5, 120, "x.Late", host=None),
    make_console_line(6, 120, HEADER + "EXP- without digits"),
]

# With seven rows, the IDF is ln 4 for a term that appears in one row and ln 2 for a term that appears in three.
TEXTS = ["a", "a", "a b", "c", "d d", "", ""]
UNIT_SQUARED_DISTANCE = log(2) ** 2
EMPTY_STACK_TRACE = {"stack_trace_01": "", "stack_trace_02": ""}


@pytest.fixture(scope="module")
def logs(tmp_path_factory) -> str:
    signature_specs = [
        (0, 2, SLOW),
        (1, 1, SLOW),
        (0, 3, {}),
        (0, 3, {}),
        (1, 5, {}),
        (30, 100, {}),
        (30, 0, NO_TRACE),
    ]
    ledger_entries = [
        (0, "digest"),
        (30, "digest"),
        (1, "outliers"),
        (1, "outliers"),
        (0, "Outliers"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("logs"),
        log_records=RECORDS,
        console_lines=LINES,
        signature_rows=[
            make_signature_row(row_id, batch, n, **fields)
            for row_id, (batch, n, fields) in enumerate(signature_specs, 1)
        ],
        detector_ledger=[
            {"batch_id": batch, "detector": name, "consumed_at": START_TIME}
            for batch, name in ledger_entries
        ],
    )


@pytest.fixture(scope="module")
def vectors(tmp_path_factory) -> str:
    """Write the vector test tables. Centroid 1 is the origin, 2 is the vector for the text 'd', and 3 ties with 1."""
    points = [
        (0.0, 1),
        (2.0, 1),
        (3.0, 2),
        (9.0, 2),
        (3.5, None),
        (1.0, None),
        (6.0, None),
        (float("nan"), 1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("vectors"),
        signature_rows=[
            make_signature_row(n, 30 * (n == 7), message=text, **EMPTY_STACK_TRACE)
            for n, text in enumerate(TEXTS, 1)
        ],
        preset_centres=[
            {"cluster_id": n, "bucket_no": bucket("d"), "weight": log(4) * (n == 2)}
            for n in (1, 2, 3)
        ],
        embeddings=[
            {"vec_id": n, "embedding": [x] + [0.0] * 63, "label": label}
            for n, (x, label) in enumerate(points)
        ],
    )


BOOM = ("ERROR", "main", "x.Boom")
MAIN = ("ERROR", "main")

EXPECTED_VECTOR_RESULTS = {
    scoring.cluster_representatives: [
        (6, 1, 0.0, 2, True),
        (7, 1, 0.0, 2, False),
        (5, 2, 4 * UNIT_SQUARED_DISTANCE, 1, True),
    ],
    scoring.per_cluster_outliers: [
        (3, 1, 5 * UNIT_SQUARED_DISTANCE, 5 * UNIT_SQUARED_DISTANCE),
        (5, 2, 4 * UNIT_SQUARED_DISTANCE, 4 * UNIT_SQUARED_DISTANCE),
    ],
    scoring.cluster_top_terms: [
        (1, 1, "a", 3, log(8)),
        (1, 2, "b", 1, log(4)),
        (1, 3, "c", 1, log(4)),
        (2, 1, "d", 2, log(16)),
    ],
    scoring.outlier_explanations: [
        (row_id, rank, bucket(token), token, units * UNIT_SQUARED_DISTANCE)
        for row_id, rank, token, units in zip(
            [1, 2, 3, 3, 4, 5], [1, 1, 1, 2, 1, 1], "aabacd", [1, 1, 4, 1, 4, 4]
        )
    ],
    scoring.cluster_drift_by_hour: [
        ("2025-03-09 01", 1, 5, 5 / 6, 6 / 7, 11 / 5 * UNIT_SQUARED_DISTANCE),
        ("2025-03-09 01", 2, 1, 1 / 6, 1 / 7, 4 * UNIT_SQUARED_DISTANCE),
        ("2025-03-09 01", 3, 0, 0.0, 0.0, None),
        ("2025-03-09 02", 1, 1, 1.0, 6 / 7, 0.0),
        ("2025-03-09 02", 2, 0, 0.0, 1 / 7, None),
        ("2025-03-09 02", 3, 0, 0.0, 0.0, None),
    ],
    scoring.dense_vector_outliers: [
        (0, 1, 1.0, False, True),
        (1, 1, 1.0, False, True),
        (2, 1, 4.0, False, True),
        (3, 2, 9.0, False, True),
        (4, 1, 6.25, False, True),
        (5, 1, 0.0, True, False),
        (6, 2, 0.0, True, False),
    ],
}


@pytest.mark.parametrize(
    "query", EXPECTED_VECTOR_RESULTS, ids=lambda query: query.__name__
)
def test_vector_query_matches_expected_rows(spark, vectors, query):
    assert_rows_equal(query(spark, vectors), EXPECTED_VECTOR_RESULTS[query])


def test_reports_hash_collision_between_two_tokens(spark, tmp_path):
    colliding_token = next(
        token for token in map("w{}".format, range(10**6)) if bucket(token) == 2207
    )
    rows = [
        make_signature_row(
            1, message=f"Error {colliding_token} {colliding_token}", **EMPTY_STACK_TRACE
        ),
        make_signature_row(2, 0, 9, message="error other", **EMPTY_STACK_TRACE),
    ]
    report_df = features.hash_collision_report(
        spark, write_tables(tmp_path, signature_rows=rows)
    )
    assert_rows_equal(report_df, [(2207, 2, 4, "error", 2)])
