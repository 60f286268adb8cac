"""DuckDB SQL equivalents of the queries in `digests` that do not fit a model."""

from tracesift.plans.shared_sql import (
    ALERT_TEXT,
    ANALYSIS_TEXT,
    is_consumed,
    build_score_ctes,
)

_PENDING = f"NOT {is_consumed('digest')}"

FREQUENT_LINES = f"""
SELECT row_id, batch_id, number, {ALERT_TEXT} AS alert_text,
       concat_ws(' ', date_time, log_level, multi_thread_id, message, stack_trace_01, stack_trace_02) AS readable_text
FROM signature_rows
WHERE number > 2
"""

RARE_TEXTS = f"""
SELECT row_id, number, {ALERT_TEXT} AS alert_text, {ANALYSIS_TEXT} AS analysis_text FROM signature_rows WHERE number < 3
"""

ALERT_BUDGETS = """
SELECT coalesce(hour, 'all') AS hour_text, count(*) FILTER (number > 2) AS frequent_rows,
       count(*) FILTER (number < 3) AS rare_rows, frequent_rows // 2 AS k, k > 1 AS will_cluster,
       frequent_rows + IF(will_cluster, k, 0) AS announced
FROM (SELECT left(date_time, 13) AS hour, number FROM signature_rows)
GROUP BY ROLLUP (hour)
"""

BATCH_DIGESTS = f"""
WITH digests AS (
    SELECT batch_id, 'email' AS protocol, count(*) FILTER (number > 2) AS item_count,
           string_agg(IF(number > 2, chr(13) || chr(13) || '[' || coalesce({ALERT_TEXT}, 'null') || ']', ''), ''
                      ORDER BY row_id) AS item_lines
    FROM signature_rows
    WHERE {_PENDING}
    GROUP BY batch_id
)
SELECT batch_id, protocol, endpoint, item_count, item_lines,
       'Error digest' || chr(13) || item_count || ' item(s) need a look.' || chr(13)
       || 'Each gives time, level, thread, message and top of the trace.' || item_lines AS body
FROM digests JOIN (SELECT DISTINCT protocol, endpoint FROM alert_endpoints WHERE endpoint IS NOT NULL) USING (protocol)
"""

ITEMS_FROM_SAVED_CENTRES = f"""
WITH {build_score_ctes(f"number < 3 AND {_PENDING}")},
frequent AS (SELECT * FROM signature_rows WHERE number > 2 AND {_PENDING}),
items AS (
    SELECT 'frequent' AS section, row_id, NULL::BIGINT AS cluster_id, {ALERT_TEXT} AS alert_text FROM frequent
    UNION ALL
    SELECT 'representative', row_id, cluster_id, {ALERT_TEXT} FROM scored
    WHERE (SELECT count(*) FROM frequent) >= 4
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY square_distance, row_id) = 1
)
SELECT row_number() OVER (ORDER BY section, cluster_id, row_id) AS item_no, * FROM items
"""
