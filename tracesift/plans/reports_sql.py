"""DuckDB SQL equivalents of the exact queries in `reports`."""

from tracesift.plans.shared_sql import (
    BATCH_END,
    SIGNATURE_COLUMNS,
    TRACE_COLUMNS,
    to_utc,
    window_end,
    window_start,
)
from tracesift.plans.streams_sql import ASSEMBLED_RECORDS

_HOUR_START = window_start("arrived_at", 3600)
_GROUP_SUMMARY = """count(*) AS signatures,
       count(*) FILTER (size > 2 AND stack_trace_01 IS NOT NULL) AS frequent_signatures,
       sum(IF(size > 2 AND stack_trace_01 IS NOT NULL, size, 0))::BIGINT AS covered_records"""

HOURLY_REDUCTION = f"""
SELECT hour_start, sum(size)::BIGINT AS records, {_GROUP_SUMMARY}, records / signatures AS reduction
FROM (
    SELECT {_HOUR_START} AS hour_start, {BATCH_END}, {SIGNATURE_COLUMNS}, count(*) AS size FROM log_records GROUP BY ALL
)
GROUP BY ROLLUP (hour_start)
"""

DIGEST_SIZE_BY_THRESHOLD = f"""
SELECT min_repeats, count(*) FILTER (number >= min_repeats) AS frequent_rows,
       count(*) FILTER (number < min_repeats) AS rare_rows,
       sum(IF(number >= min_repeats, number, 0))::BIGINT AS covered_number,
       count(DISTINCT [{SIGNATURE_COLUMNS}]) FILTER (number >= min_repeats) AS distinct_signatures,
       frequent_rows // 2 AS k, frequent_rows + IF(k > 1, k, 0) AS announced
FROM (SELECT *, unnest([2, 3, 5, 10, 20, 50, 100]) AS min_repeats FROM signature_rows)
GROUP BY min_repeats
"""

SIGNATURES_BY_BATCH_LENGTH = f"""
WITH sized AS (
    SELECT batch_seconds, {window_end("arrived_at", "batch_seconds")} AS batch_end, {SIGNATURE_COLUMNS},
           count(*) AS size
    FROM (SELECT *, unnest([2, 30, 120, 300, 3600]) AS batch_seconds FROM log_records)
    GROUP BY ALL
)
SELECT batch_seconds, count(DISTINCT batch_end) AS batches, {_GROUP_SUMMARY}, max(batch_size)::BIGINT AS largest_batch
FROM (SELECT *, sum(size) OVER (PARTITION BY batch_seconds, batch_end) AS batch_size FROM sized)
GROUP BY batch_seconds
"""

SIGNATURES_BY_STACK_DEPTH = f"""
SELECT stack_depth, {_GROUP_SUMMARY}, count(*) FILTER (size = 1) AS singletons
FROM (
    SELECT stack_depth, {BATCH_END}, log_level, multi_thread_id, stack_trace_01, [{TRACE_COLUMNS}][:stack_depth],
           count(*) AS size
    FROM (SELECT *, unnest(range(1, 14))::INTEGER AS stack_depth FROM log_records)
    GROUP BY ALL
)
GROUP BY stack_depth
"""

SLOW_BURN_SIGNATURES = f"""
SELECT min(row_id) AS first_row_id, log_level, multi_thread_id, stack_trace_01,
       first(message ORDER BY row_id) AS message, count(DISTINCT batch_id) AS batches,
       sum(number)::BIGINT AS total_number, min(date_time) AS first_seen, max(date_time) AS last_seen
FROM signature_rows
GROUP BY {SIGNATURE_COLUMNS}
HAVING max(number) <= 2 AND batches >= 2 AND total_number > 2
"""

FAULTS_ACROSS_THREADS = f"""
SELECT min(record_id) AS first_record_id, batch_end, log_level, stack_trace_01, count(*) AS records,
       count(DISTINCT [multi_thread_id]) AS threads
FROM (
    SELECT *, {BATCH_END} AS batch_end, count(*) OVER (PARTITION BY batch_end, {SIGNATURE_COLUMNS}) AS on_thread
    FROM log_records
    WHERE stack_trace_01 IS NOT NULL
)
GROUP BY batch_end, log_level, {TRACE_COLUMNS}
HAVING records > 2 AND max(on_thread) <= 2
"""

FLOODS_WITHOUT_TRACE = f"""
SELECT min(record_id) AS first_record_id, {BATCH_END} AS batch_end, log_level,
       regexp_replace(message, '[0-9]+', '#', 'g') AS message_pattern, count(*) AS records,
       count(DISTINCT host) AS hosts
FROM log_records
WHERE stack_trace_01 IS NULL
GROUP BY ALL
HAVING records > 2
"""

HOURLY_TOP_SIGNATURES = f"""
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY records DESC, first_record_id))::INTEGER AS place,
       first_record_id, log_level, multi_thread_id, stack_trace_01, message, records,
       records / sum(records) OVER (PARTITION BY hour_start) AS hour_share
FROM (
    SELECT {_HOUR_START} AS hour_start, {SIGNATURE_COLUMNS}, min(record_id) AS first_record_id,
           first(message ORDER BY record_id) AS message, count(*) AS records
    FROM log_records
    WHERE stack_trace_01 IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
"""

FREQUENT_SIGNATURE_DETAILS = f"""
SELECT min(record_id) AS first_record_id, batch_end, count(*) AS number, count(DISTINCT host) AS hosts,
       count(DISTINCT message) AS message_variants, first(message ORDER BY alike DESC, message) AS top_message,
       max(alike) AS top_message_records, {to_utc("min(logged_at)")} AS first_logged_at,
       {to_utc("max(logged_at)")} AS last_logged_at
FROM (
    SELECT *, {BATCH_END} AS batch_end,
           count(message) OVER (PARTITION BY batch_end, {SIGNATURE_COLUMNS}, message) AS alike
    FROM log_records
    WHERE stack_trace_01 IS NOT NULL
)
GROUP BY batch_end, {SIGNATURE_COLUMNS}
HAVING number > 2
"""

SPIKES = f"""
SELECT batch_end, stack_trace_01, records, coalesce(sum(records) OVER hour_before, 0)::BIGINT AS prior_records, hosts
FROM (
    SELECT {BATCH_END} AS batch_end, stack_trace_01, count(*) AS records, count(DISTINCT host) AS hosts
    FROM log_records
    WHERE stack_trace_01 IS NOT NULL
    GROUP BY ALL
)
WINDOW hour_before AS (
    PARTITION BY stack_trace_01 ORDER BY batch_end
    RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 2 MINUTES PRECEDING
)
QUALIFY records > 2 AND 6 * records >= prior_records AND batch_end >= min(batch_end) OVER () + INTERVAL 1 HOUR
"""

ERROR_CODES = f"""
SELECT error_code, count(*) AS records, count(DISTINCT host) AS hosts, {to_utc("min(arrived_at)")} AS first_arrived_at,
       {to_utc("max(arrived_at)")} AS last_arrived_at,
       first(stack_trace_01 ORDER BY alike DESC, stack_trace_01) AS top_exception
FROM (
    SELECT *, regexp_extract(message, 'EXP-[0-9]+') AS error_code,
           count(stack_trace_01) OVER (PARTITION BY error_code, stack_trace_01) AS alike
    FROM ({ASSEMBLED_RECORDS}) JOIN (SELECT line_id, arrived_at FROM console_lines) USING (line_id)
)
WHERE error_code <> ''
GROUP BY error_code
"""

MESSAGE_TEMPLATES = """
SELECT first_record_id, exception, first_frame, records, len(texts) AS variants,
       array_to_string(list_transform(
           list_transform(texts[1], lambda word, i: list_transform(texts, lambda words: words[i])),
           lambda words: IF(2 * list_max(map_values(list_histogram(words))) > len(words), list_mode(words), '<*>')
       ), ' ') AS template
FROM (
    SELECT split_part(stack_trace_01, ':', 1) AS exception, stack_trace_02 AS first_frame,
           len(string_split(message, ' ')), min(record_id) AS first_record_id, count(*) AS records,
           list(DISTINCT string_split(message, ' ')) AS texts
    FROM log_records
    WHERE stack_trace_01 IS NOT NULL AND message IS NOT NULL
    GROUP BY ALL
)
WHERE records > 2
"""

CASCADES = """
WITH records AS (
    SELECT row_number() OVER () AS record_no, host, epoch_us(arrived_at) AS arrival,
           split_part(stack_trace_01, ':', 1) AS exception, stack_trace_02 AS frame,
           min(record_id) OVER (PARTITION BY exception, frame) AS id
    FROM log_records
    WHERE host IS NOT NULL AND stack_trace_01 IS NOT NULL
),
faults AS (SELECT id, exception, frame, count(*) AS records FROM records GROUP BY ALL),
pairs AS (
    SELECT a.id AS lead_id, b.id AS next_id, count(DISTINCT a.record_no) AS followed_records,
           count(DISTINCT a.host) AS hosts, sum(followed_records) OVER (PARTITION BY next_id) AS all_followed
    FROM records a JOIN records b ON a.host = b.host AND a.id != b.id AND b.arrival - a.arrival BETWEEN 1 AND 120000000
    GROUP BY lead_id, next_id
)
SELECT lead_id, next_id, a.exception AS lead_exception, a.frame AS lead_frame, b.exception AS next_exception,
       b.frame AS next_frame, followed_records, hosts, a.records AS lead_records,
       followed_records / a.records / (all_followed / ((SELECT count(*) FROM records) - b.records)) AS lift
FROM pairs JOIN faults a ON a.id = lead_id JOIN faults b ON b.id = next_id
WHERE followed_records > 2
"""
