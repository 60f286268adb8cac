"""Shared DuckDB SQL fragments. Timestamps are returned as timezone-naive UTC."""

from tracesift.schema import LOG_FIELDS, SIGNATURE_FIELDS, TRACE_FIELDS

TRACE_COLUMNS = ", ".join(TRACE_FIELDS)
SIGNATURE_COLUMNS = ", ".join(SIGNATURE_FIELDS)
LOG_COLUMNS = ", ".join(LOG_FIELDS)

ALERT_TEXT = (
    "date_time || ' ' || log_level || ' ' || multi_thread_id || ' ' || message "
    "|| ' ' || stack_trace_01 || ' ' || stack_trace_02"
)
ANALYSIS_TEXT = (
    "replace(message || ' ' || stack_trace_01 || ' ' || stack_trace_02, '.', ' ')"
)


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def window_start(timestamp: str, seconds: int | str) -> str:
    return f"time_bucket(to_seconds({seconds}), {to_utc(timestamp)}, TIMESTAMP '1970-01-01')"


def window_end(timestamp: str, seconds: int | str) -> str:
    return f"({window_start(timestamp, seconds)} + to_seconds({seconds}))"


def format_timestamp(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S.%g')"


def is_consumed(detector: str) -> str:
    return f"batch_id IN (SELECT batch_id FROM detector_ledger WHERE detector = '{detector}')"


BATCH_END = window_end("arrived_at", 120)


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT & 4294967295)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"((({value}) << {bits} | (({value}) >> {32 - bits})) & 4294967295)"


def _murmur3_mix_k1(k1: str) -> str:
    return _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(k1, 0xCC9E2D51), 15), 0x1B873593
    )


def _read_uint32_le(offset: str) -> str:
    return " + ".join(
        f"coalesce(bytes[{offset} + {i + 1}], 0) * {256**i}" for i in range(4)
    )


def build_token_ctes(condition: str = "true") -> str:
    """Build the `texts` and `tokens` CTEs for signature rows matching `condition`, bucketing tokens by MurmurHash3."""
    return rf"""
texts AS (
    SELECT *, {ANALYSIS_TEXT} AS analysis_text FROM signature_rows WHERE ({condition}) AND analysis_text IS NOT NULL
),
split AS (
    SELECT row_id, generate_subscripts(words, 1) - 1 AS token_no, unnest(words) AS token
    FROM (
        SELECT row_id, rtrim(regexp_replace(lower(analysis_text), '[\x09-\x0d]', ' ', 'g'), ' ') AS trimmed,
               string_split(trimmed, ' ') AS words
        FROM texts
    )
    WHERE trimmed <> ''
),
hashed AS (
    SELECT token, ((h3 - IF(h3 >= 2147483648, 4294967296, 0)) % 10000 + 10000) % 10000 AS bucket_no
    FROM (
        SELECT token,
               {_multiply_uint32("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1,
               {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2,
               xor(h2, h2 >> 16)::BIGINT AS h3
        FROM (
            SELECT token, xor(xor(
                list_reduce(
                    list_prepend(42::UBIGINT, list_transform(range(len(bytes) // 4), lambda i: {_read_uint32_le("4 * i")})),
                    lambda h, k: ({_rotate_left_uint32(f"xor(h, {_murmur3_mix_k1('k')})", 13)} * 5 + {0xE6546B64}) & 4294967295
                ),
                {_murmur3_mix_k1(_read_uint32_le("len(bytes) // 4 * 4"))}
            ), len(bytes)::UBIGINT) AS h0
            FROM (
                SELECT token,
                       list_transform(regexp_extract_all(hex(token), '..'), lambda b: ('0x' || b)::UBIGINT) AS bytes
                FROM (SELECT DISTINCT token FROM split)
            )
        )
    )
),
tokens AS (
    SELECT row_id, token_no::INTEGER AS token_no, token, bucket_no::INTEGER AS bucket_no
    FROM split JOIN hashed USING (token)
)"""


def build_vector_ctes(condition: str = "true", counted: str = "true") -> str:
    """Extend `build_token_ctes` with `weights` (IDF fitted on rows matching `counted`) and `vectors` (TF-IDF)."""
    return f"""{build_token_ctes(condition)},
weights AS (
    SELECT bucket_no::INTEGER AS bucket_no, count(DISTINCT row_id) AS bucket_rows,
           any_value(total) AS total_rows, ln((total_rows + 1) / (bucket_rows + 1)) AS idf
    FROM (SELECT range AS bucket_no, (SELECT count(*) FROM texts WHERE {counted}) AS total FROM range(10000))
    LEFT JOIN (SELECT * FROM tokens WHERE row_id IN (SELECT row_id FROM texts WHERE {counted})) USING (bucket_no)
    GROUP BY bucket_no
),
vectors AS (
    SELECT row_id, bucket_no, count(*) * any_value(idf) AS weight
    FROM tokens JOIN weights USING (bucket_no)
    GROUP BY row_id, bucket_no
)"""


def build_score_ctes(condition: str = "true", counted: str = "true") -> str:
    """Extend `build_vector_ctes` with `scored`: each text with its nearest saved centroid and squared distance."""
    return f"""{build_vector_ctes(condition, counted)},
terms AS (
    SELECT row_id, unnest(centres, recursive := true)
    FROM (
        SELECT row_id,
               (SELECT list(c) FROM (SELECT cluster_id, sum(weight ^ 2) AS term FROM preset_centres GROUP BY 1) c)
               AS centres
        FROM texts
    )
    UNION ALL
    SELECT row_id, cluster_id, -2 * v.weight * c.weight FROM vectors v JOIN preset_centres c USING (bucket_no)
),
distances AS (
    SELECT row_id, cluster_id, round(greatest(sum(term) + coalesce(any_value(norm), 0), 0), 6) AS square_distance
    FROM terms LEFT JOIN (SELECT row_id, sum(weight ^ 2) AS norm FROM vectors GROUP BY row_id) USING (row_id)
    GROUP BY row_id, cluster_id
),
scored AS (
    SELECT * FROM texts JOIN distances USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY square_distance, cluster_id) = 1
)"""
