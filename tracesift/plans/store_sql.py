"""DuckDB SQL equivalents of the queries in `store`."""

from tracesift.plans.shared_sql import (
    BATCH_END,
    SIGNATURE_COLUMNS,
    is_consumed,
    format_timestamp,
    to_utc,
)

PENDING_BATCHES = " UNION ALL ".join(f"""
SELECT '{detector}' AS detector, batch_id, min(date_time) AS date_time, count(*) AS signatures,
       count(*) FILTER (number > 2) AS frequent_rows, count(*) FILTER (number < 3) AS rare_rows
FROM signature_rows
WHERE NOT {is_consumed(detector)}
GROUP BY batch_id
""" for detector in ("digest", "outliers"))

REBUILT_SIGNATURES = f"""
SELECT min(record_id) AS row_id, {format_timestamp(BATCH_END)} AS date_time, first(message ORDER BY record_id) AS message,
       {SIGNATURE_COLUMNS}, count(stack_trace_01) AS number
FROM log_records
GROUP BY ALL
"""

BATCHES_AFTER_PURGE = f"""
SELECT batch_id, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       sum(IF(kept, number, 0))::BIGINT AS number_after
FROM (SELECT *, NOT ({is_consumed("digest")} AND {is_consumed("outliers")}) AS kept FROM signature_rows)
GROUP BY batch_id
"""

ROWS_AFTER_PURGE = f"""
SELECT row_id, batch_id, date_time, message, {SIGNATURE_COLUMNS}, number
FROM signature_rows
WHERE NOT ({is_consumed("digest")} AND {is_consumed("outliers")})
"""

DEDUPLICATED_SIGNATURES = f"""
SELECT min(row_id) AS row_id, batch_id, date_time, message, {SIGNATURE_COLUMNS}, number
FROM signature_rows
GROUP BY ALL
"""

CATALOG = f"""
SELECT {SIGNATURE_COLUMNS}, sum(number)::BIGINT AS total_number, min(seen) AS first_seen, max(seen) AS last_seen,
       CASE WHEN bool_and(in_store) THEN 'kept' WHEN bool_or(in_store) THEN 'updated' ELSE 'inserted' END AS status
FROM (
    SELECT {SIGNATURE_COLUMNS}, number, date_time AS seen, true AS in_store FROM signature_rows
    UNION ALL
    SELECT {SIGNATURE_COLUMNS}, (stack_trace_01 IS NOT NULL)::BIGINT, {format_timestamp(to_utc("arrived_at"))}, false FROM log_records
)
GROUP BY {SIGNATURE_COLUMNS}
"""
