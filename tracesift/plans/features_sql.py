"""DuckDB SQL equivalents of the queries in `features`."""

from tracesift.plans.shared_sql import build_token_ctes, build_vector_ctes

TOKENS = f"WITH {build_token_ctes()} SELECT row_id, token_no, token FROM tokens"

TERM_COUNTS = f"WITH {build_token_ctes()} SELECT row_id, bucket_no, count(*) AS term_count FROM tokens GROUP BY ALL"

TERM_WEIGHTS = f"WITH {build_vector_ctes()} SELECT * FROM weights"

VECTOR_ENTRIES = f"WITH {build_vector_ctes()} SELECT * FROM vectors"

SHARED_BUCKETS = f"""
WITH {build_token_ctes()}
SELECT bucket_no, count(*) AS distinct_tokens, sum(times)::BIGINT AS occurrences,
       first(token ORDER BY times DESC, token) AS top_token, max(times) AS top_occurrences
FROM (SELECT bucket_no, token, count(*) AS times FROM tokens GROUP BY ALL)
GROUP BY bucket_no
HAVING count(*) > 1
"""
