"""Column groups and the declared schemas of the input tables.

A *trace* is the exception line followed by up to twelve frames. A *signature* is a trace together with the log
level and the thread. Both use exact, null-safe equality: nulls equal each other and differ from the empty string.
"""

from collections.abc import Iterable

TRACE_FIELDS = tuple(f"stack_trace_{position:02d}" for position in range(1, 14))
SIGNATURE_FIELDS = ("log_level", "multi_thread_id", *TRACE_FIELDS)
LOG_FIELDS = ("log_level", "multi_thread_id", "message", *TRACE_FIELDS)

# The signature fields shown in reports.
SIGNATURE_PREFIX_FIELDS = SIGNATURE_FIELDS[:3]

# A stored signature row is keyed by its first record: that record's ID, and its array index if the source
# message's payload was an array.
ROW_KEY = ("row_id", "item_no")


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL fragment that declares each name as a string column."""
    return ", ".join(f"{name} string" for name in names)


LOG_MESSAGES_SCHEMA = (
    "message_id bigint, topic string, host string, arrived_at timestamp, payload string"
)
CONSOLE_LINES_SCHEMA = (
    "line_id bigint, topic string, host string, arrived_at timestamp, line_text string"
)
LOG_RECORDS_SCHEMA = f"record_id bigint, arrived_at timestamp, logged_at timestamp, host string, {string_columns_ddl(LOG_FIELDS)}"
SIGNATURE_ROWS_SCHEMA = f"row_id bigint, batch_id bigint, date_time string, message string, {string_columns_ddl(SIGNATURE_FIELDS)}, number bigint"
STORED_SIGNATURES_SCHEMA = (
    f"date_time string, message string, {string_columns_ddl(SIGNATURE_FIELDS)}, number bigint, "
    "batch_id bigint, row_id bigint, item_no int"
)
DETECTOR_LEDGER_SCHEMA = "batch_id bigint, detector string, consumed_at timestamp"
ALERT_ENDPOINTS_SCHEMA = "endpoint_id bigint, protocol string, endpoint string"
CENTROID_ENTRIES_SCHEMA = "cluster_id bigint, bucket_no int, weight double"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

INPUT_SCHEMAS = {
    "log_messages": LOG_MESSAGES_SCHEMA,
    "console_lines": CONSOLE_LINES_SCHEMA,
    "log_records": LOG_RECORDS_SCHEMA,
    "signature_rows": SIGNATURE_ROWS_SCHEMA,
    "detector_ledger": DETECTOR_LEDGER_SCHEMA,
    "alert_endpoints": ALERT_ENDPOINTS_SCHEMA,
    "preset_centres": CENTROID_ENTRIES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}
