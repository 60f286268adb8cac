"""DuckDB SQL for the final results of the queries in `streams` that do not fit a model."""

from tracesift.plans.shared_sql import (
    BATCH_END,
    LOG_COLUMNS,
    SIGNATURE_COLUMNS,
    TRACE_COLUMNS,
    is_consumed,
    build_score_ctes,
    build_token_ctes,
    to_utc,
    window_end,
)
from tracesift.schema import TRACE_FIELDS

_LINES = f"(SELECT line_id, {window_end('arrived_at', 2)} AS batch_end, line_text FROM console_lines)"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}"
_HEADER_PATTERN = rf"(?s)^{_TIMESTAMP_PATTERN} ([^ ]+) \[([^\]]*)\] (.*)"
_FRAME_COLUMNS = ", ".join(
    f"lines[{position}] AS {name}" for position, name in enumerate(TRACE_FIELDS, 2)
)

MARKED_BATCH_LINES = f"SELECT * FROM {_LINES} QUALIFY bool_or(line_text = 'EXP-') OVER (PARTITION BY batch_end)"

MATCHING_BATCH_LINES = f"""
SELECT *, coalesce(contains(line_text, 'EXP-'), false) AS is_match,
       nullif(regexp_extract(line_text, 'EXP-[0-9]+'), '') AS error_code
FROM {_LINES}
QUALIFY bool_or(is_match) OVER (PARTITION BY batch_end)
"""

MARKED_AND_FOLLOWING_LINES = f"""
WITH marked AS (SELECT batch_end FROM {_LINES} WHERE line_text = 'EXP-')
SELECT *, batch_end NOT IN (FROM marked) AS carried_over
FROM {_LINES}
WHERE batch_end IN (FROM marked) OR batch_end - INTERVAL 2 SECONDS IN (FROM marked)
"""

ASSEMBLED_RECORDS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (regexp_matches(line_text, '{_HEADER_PATTERN}'))
              OVER (PARTITION BY host ORDER BY arrived_at, line_id) AS header_no
    FROM console_lines
    WHERE line_text NOT IN ('', 'EXP-')
),
grouped AS (
    SELECT first(line_id ORDER BY arrived_at, line_id) AS line_id, host,
           list(line_text ORDER BY arrived_at, numbered.line_id) AS lines
    FROM numbered
    WHERE header_no > 0
    GROUP BY host, header_no
)
SELECT line_id, host, regexp_extract(lines[1], '{_HEADER_PATTERN}', 1) AS log_level,
       regexp_extract(lines[1], '{_HEADER_PATTERN}', 2) AS multi_thread_id, regexp_extract(lines[1], '{_HEADER_PATTERN}', 3) AS message,
       {_FRAME_COLUMNS}, len(lines) - 1 AS trace_lines
FROM grouped
"""

EVENT_TIME_COUNTS = f"""
SELECT min(record_id) AS first_record_id, {window_end("logged_at", 120)} AS window_end, log_level, multi_thread_id,
       stack_trace_01, first(message ORDER BY record_id) AS message, count(stack_trace_01) AS number
FROM log_records
WHERE abs(epoch_us(arrived_at) - epoch_us(logged_at)) <= 600000000
GROUP BY window_end, {SIGNATURE_COLUMNS}
"""

COUNTS_WITHOUT_RESENDS = f"""
SELECT min(record_id) AS first_record_id, {BATCH_END} AS batch_end, count(*) AS kept_records,
       count(stack_trace_01) AS number
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM log_records)
    WINDOW twins AS (PARTITION BY logged_at, host, {LOG_COLUMNS} ORDER BY arrived_at, record_id)
    QUALIFY coalesce(epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER twins) > 3600000000, true)
)
GROUP BY batch_end, {SIGNATURE_COLUMNS}
"""

SLIDING_FREQUENT = f"""
SELECT {window_end("arrived_at", 30)} + to_seconds(shift) AS window_end, min(record_id) AS first_record_id,
       log_level, multi_thread_id, stack_trace_01, count(*) AS number
FROM (SELECT *, unnest([0, 30, 60, 90]) AS shift FROM log_records WHERE stack_trace_01 IS NOT NULL)
GROUP BY window_end, {SIGNATURE_COLUMNS}
HAVING number > 2
"""

EPISODES = f"""
WITH gaps AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER alike) > 120000000 AS after_gap
    FROM log_records
    WHERE stack_trace_01 IS NOT NULL
    WINDOW alike AS (PARTITION BY {SIGNATURE_COLUMNS} ORDER BY arrived_at)
)
SELECT min(record_id) AS first_record_id, log_level, multi_thread_id, stack_trace_01,
       {to_utc("min(arrived_at)")} AS started_at, {to_utc("max(arrived_at)")} AS ended_at, count(*) AS number
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY {SIGNATURE_COLUMNS} ORDER BY arrived_at) AS episode
    FROM gaps
)
GROUP BY episode, {SIGNATURE_COLUMNS}
HAVING number > 2
"""

ALERTS_AFTER_COOLDOWN = f"""
WITH RECURSIVE frequent AS (
    SELECT row_id, date_time, number, try_strptime(date_time, '%Y-%m-%d %H:%M:%S.%g') AS stamped,
           dense_rank() OVER (ORDER BY {SIGNATURE_COLUMNS}) AS signature,
           row_number() OVER (PARTITION BY {SIGNATURE_COLUMNS} ORDER BY date_time, row_id) AS turn
    FROM signature_rows
    WHERE number > 2 AND regexp_full_match(date_time, '{_TIMESTAMP_PATTERN}') AND stamped IS NOT NULL
),
walk AS (
    SELECT signature, turn, number, row_id AS sent_id, stamped AS sent_at FROM frequent WHERE turn = 1
    UNION ALL
    SELECT f.signature, f.turn, f.number,
           IF(f.stamped >= sent_at + INTERVAL 30 MINUTES, f.row_id, sent_id),
           IF(f.stamped >= sent_at + INTERVAL 30 MINUTES, f.stamped, sent_at)
    FROM walk JOIN frequent f ON f.signature = walk.signature AND f.turn = walk.turn + 1
)
SELECT f.row_id, f.date_time, f.number, count(*) - 1 AS held_rows, (sum(walk.number) - f.number)::BIGINT AS held_number
FROM walk JOIN frequent f ON f.row_id = sent_id
GROUP BY f.row_id, f.date_time, f.number
"""

FIRST_OF_NEW_TRACES = f"""
SELECT record_id, {to_utc("r.arrived_at")} AS arrived_at, host, message, {TRACE_COLUMNS}
FROM log_records r
WHERE stack_trace_01 IS NOT NULL
  AND to_json([{TRACE_COLUMNS}]) NOT IN (SELECT to_json([{TRACE_COLUMNS}]) FROM signature_rows)
QUALIFY row_number() OVER (PARTITION BY {TRACE_COLUMNS} ORDER BY r.arrived_at, record_id) = 1
"""

SCORES_AGAINST_HISTORY = f"""
WITH {build_score_ctes(counted=is_consumed("outliers"))},
farthest AS (SELECT square_distance FROM scored WHERE {is_consumed("outliers")} ORDER BY 1 DESC LIMIT 5)
SELECT row_id, cluster_id, square_distance,
       (SELECT count(*) FROM farthest WHERE farthest.square_distance > scored.square_distance) < 5 AS is_outlier
FROM scored
WHERE NOT {is_consumed("outliers")}
"""

HOURLY_TERM_WEIGHTS = f"""
WITH {build_token_ctes()},
so_far AS (
    SELECT hour_text, row_id, count(*) OVER (PARTITION BY hour_text) AS total_rows
    FROM (SELECT DISTINCT left(date_time, 13) AS hour_text FROM texts) JOIN texts ON left(date_time, 13) <= hour_text
)
SELECT hour_text, bucket_no, count(DISTINCT row_id) AS bucket_rows, total_rows,
       ln((total_rows + 1) / (bucket_rows + 1)) AS idf
FROM so_far JOIN tokens USING (row_id)
GROUP BY hour_text, bucket_no, total_rows
"""
