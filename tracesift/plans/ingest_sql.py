"""DuckDB SQL equivalents of the queries in `ingest`."""

from tracesift.plans.shared_sql import (
    BATCH_END,
    LOG_COLUMNS,
    SIGNATURE_COLUMNS,
    format_timestamp,
    to_utc,
    window_end,
)
from tracesift.plans.streams_sql import ASSEMBLED_RECORDS
from tracesift.schema import LOG_FIELDS

_FIELDS = ", ".join(f"object ->> '{name}' AS {name}" for name in LOG_FIELDS)

_RECORDS_CTE = f"""
listed AS (
    SELECT *, IF(len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0, items, NULL)
           AS objects
    FROM (
        SELECT *, TRY_CAST(payload AS JSON) AS parsed,
               CASE json_type(parsed) WHEN 'OBJECT' THEN [parsed] WHEN 'ARRAY' THEN json_extract(parsed, '$[*]') END
               AS items
        FROM log_messages
    )
),
records AS (
    SELECT *, {BATCH_END} AS batch_end, {_FIELDS}
    FROM (
        SELECT message_id, topic, arrived_at, (generate_subscripts(objects, 1) - 1)::INTEGER AS item_no,
               unnest(objects) AS object
        FROM listed
    )
)"""

PARSED_RECORDS = f"""
WITH {_RECORDS_CTE}
SELECT message_id, item_no, topic, {to_utc("arrived_at")} AS arrived_at, {LOG_COLUMNS} FROM records
"""

BATCH_SIGNATURES = f"""
WITH {_RECORDS_CTE}
SELECT {format_timestamp("batch_end")} AS date_time, first(message ORDER BY message_id, item_no) AS message,
       {SIGNATURE_COLUMNS}, count(stack_trace_01) AS number
FROM records
GROUP BY batch_end, {SIGNATURE_COLUMNS}
"""

FOLDER_COUNTS = f"""
WITH {_RECORDS_CTE}
SELECT batch_end, count(*) AS archived_records,
       count(DISTINCT [{SIGNATURE_COLUMNS}]) AS csv_signatures, csv_signatures AS parquet_signatures,
       count(stack_trace_01) AS csv_number, csv_number AS parquet_number
FROM records
GROUP BY batch_end
"""

BATCH_PREVIEWS = f"""
WITH {_RECORDS_CTE},
entries AS (
    SELECT *, 'record' AS kind, NULL AS number FROM records
    UNION ALL
    SELECT *, 'signature', count(stack_trace_01) OVER alike FROM records
    WINDOW alike AS (PARTITION BY batch_end, {SIGNATURE_COLUMNS})
    QUALIFY row_number() OVER (alike ORDER BY message_id, item_no) = 1
)
SELECT batch_end, kind, (row_number() OVER (listing ORDER BY message_id, item_no))::INTEGER AS place,
       count(*) OVER listing AS total_rows, message_id, item_no, {LOG_COLUMNS}, number
FROM entries
WINDOW listing AS (PARTITION BY batch_end, kind)
QUALIFY place <= 10000
"""

REJECTED_MESSAGES = rf"""
WITH {_RECORDS_CTE}
SELECT message_id, topic, host,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\n\r]*') THEN 'blank'
            WHEN NOT json_valid(payload) THEN 'broken_json'
            WHEN objects IS NULL THEN 'not_a_record'
            ELSE 'no_log_fields' END AS reason,
       payload, count(*) AS deliveries
FROM listed
WHERE message_id NOT IN (SELECT message_id FROM records WHERE coalesce({LOG_COLUMNS}) IS NOT NULL)
GROUP BY ALL
"""

FIELD_TYPES = f"""
WITH {_RECORDS_CTE},
fields AS (
    SELECT batch_end, object, unnest(list_distinct(json_keys(object) || {list(LOG_FIELDS)})) AS field_name FROM records
),
typed AS (
    SELECT batch_end, field_name,
           CASE coalesce(json_type(object, '/' || field_name), 'ABSENT')
               WHEN 'ABSENT' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number'
           END AS json_type,
           count(*) AS records
    FROM fields
    GROUP BY ALL
)
SELECT typed.*, batch_records, batch_end = min(batch_end) OVER (PARTITION BY field_name, json_type) AS first_seen
FROM typed JOIN (SELECT batch_end, count(*) AS batch_records FROM records GROUP BY batch_end) USING (batch_end)
"""

ARCHIVED_RECORDS = f"""
SELECT record_id, {to_utc("arrived_at")} AS arrived_at, {to_utc("logged_at")} AS logged_at, host, {LOG_COLUMNS}
FROM log_records
"""

ARCHIVED_SIGNATURES = f"SELECT row_id, batch_id, date_time, message, {SIGNATURE_COLUMNS}, number FROM signature_rows"

CONSOLE_SIGNATURES = f"""
SELECT min(line_id) AS row_id, {format_timestamp(BATCH_END)} AS date_time, first(message ORDER BY line_id) AS message,
       {SIGNATURE_COLUMNS}, count(stack_trace_01) AS number
FROM ({ASSEMBLED_RECORDS}) JOIN (SELECT line_id, arrived_at FROM console_lines) USING (line_id)
GROUP BY ALL
"""

LATEST_RECORDS = f"""
SELECT (row_number() OVER (ORDER BY r.arrived_at DESC, record_id DESC))::INTEGER AS place, record_id,
       {to_utc("r.arrived_at")} AS arrived_at, log_level, multi_thread_id, message, stack_trace_01, stack_trace_02
FROM log_records r
QUALIFY place <= 10000
"""

LAG_BY_HOST = f"""
WITH lags AS (
    SELECT host, epoch_us(arrived_at) - epoch_us(logged_at) AS lag_us,
           {BATCH_END} AS arrived_in, {window_end("logged_at", 120)} AS logged_in
    FROM log_records
)
SELECT host, count(*) AS records, count(*) - count(lag_us) AS no_clock,
       count(*) FILTER (arrived_in > logged_in) AS late_records,
       count(*) FILTER (arrived_in < logged_in) AS early_records,
       list(lag_us ORDER BY lag_us NULLS LAST)[(count(lag_us) + 1) // 2] AS median_lag_us, max(lag_us) AS max_lag_us
FROM lags
GROUP BY host
"""

ARRIVAL_GAPS = f"""
WITH gaps AS (
    SELECT lag(batch_end) OVER batches AS silent_from, batch_end - INTERVAL 120 SECONDS AS silent_until,
           lag(records) OVER batches AS records_before, records AS records_after, batch_end
    FROM (SELECT {BATCH_END} AS batch_end, count(*) AS records FROM log_records GROUP BY ALL)
    WINDOW batches AS (ORDER BY batch_end)
    QUALIFY silent_from < silent_until
)
SELECT silent_from, silent_until, records_before, records_after,
       count(*) FILTER ({to_utc("logged_at")} >= silent_from AND {to_utc("logged_at")} < silent_until) AS backlog_records
FROM gaps JOIN log_records ON {BATCH_END} = batch_end
GROUP BY ALL
"""
