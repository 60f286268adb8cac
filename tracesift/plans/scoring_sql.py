"""DuckDB SQL equivalents of the exact queries in `scoring`."""

from tracesift.plans.shared_sql import build_score_ctes

_CLUSTERS = "(SELECT DISTINCT cluster_id FROM preset_centres)"

ASSIGNMENTS = (
    f"WITH {build_score_ctes()} SELECT row_id, cluster_id, square_distance FROM scored"
)

CLUSTER_COSTS = f"""
WITH {build_score_ctes()}
SELECT cluster_id, count(row_id) AS members, coalesce(sum(square_distance), 0) AS squared_error,
       min(square_distance) AS min_distance, max(square_distance) AS max_distance,
       (SELECT coalesce(sum(square_distance), 0) FROM scored) AS total_squared_error
FROM {_CLUSTERS} LEFT JOIN scored USING (cluster_id)
GROUP BY cluster_id
"""

TIED_FOR_NEAREST = f"""
WITH {build_score_ctes("number < 3")},
nearest AS (
    SELECT min(row_id) AS row_id, cluster_id, square_distance FROM scored
    GROUP BY cluster_id, square_distance, date_time, log_level, multi_thread_id, message, stack_trace_01, stack_trace_02
    QUALIFY rank() OVER (PARTITION BY cluster_id ORDER BY square_distance) = 1
)
SELECT *, count(*) OVER tied AS tied_rows, row_id = min(row_id) OVER tied AS chosen
FROM nearest
WINDOW tied AS (PARTITION BY cluster_id)
"""

TOP_FIVE_OUTLIERS = f"""
WITH {build_score_ctes()}
SELECT row_id, cluster_id, square_distance, min(square_distance) OVER () AS threshold, analysis_text,
       row_number() OVER (ORDER BY square_distance DESC, row_id) = 1 AS is_headline
FROM (SELECT * FROM scored QUALIFY rank() OVER (ORDER BY square_distance DESC) <= 5)
"""

TOP_PERCENT_OUTLIERS = f"""
WITH {build_score_ctes()}
SELECT row_id, cluster_id, square_distance, min(square_distance) OVER (PARTITION BY cluster_id) AS threshold
FROM (
    SELECT * FROM scored
    QUALIFY rank() OVER (PARTITION BY cluster_id ORDER BY square_distance DESC)
            <= ceil(count(*) OVER (PARTITION BY cluster_id) / 100)
)
"""

TOP_TERMS = f"""
WITH {build_score_ctes()}
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY score DESC, token))::INTEGER AS place,
       token, occurrences, score
FROM (
    SELECT cluster_id, token, count(*) AS occurrences, round(count(*) * any_value(idf), 6) AS score
    FROM tokens JOIN scored USING (row_id) JOIN weights USING (bucket_no)
    WHERE token <> ''
    GROUP BY cluster_id, token
)
QUALIFY place <= 10
"""

OUTLIER_CONTRIBUTIONS = f"""
WITH {build_score_ctes()},
every_bucket AS (
    SELECT row_id, cluster_id, unnest(range(10000))::INTEGER AS bucket_no
    FROM (SELECT * FROM scored QUALIFY rank() OVER (ORDER BY square_distance DESC) <= 5)
),
contributions AS (
    SELECT row_id, bucket_no, token, round((coalesce(v.weight, 0) - coalesce(c.weight, 0)) ^ 2, 6) AS contribution
    FROM every_bucket
    LEFT JOIN vectors v USING (row_id, bucket_no)
    LEFT JOIN preset_centres c USING (cluster_id, bucket_no)
    LEFT JOIN (SELECT row_id, bucket_no, min(token) AS token FROM tokens GROUP BY ALL) USING (row_id, bucket_no)
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, bucket_no))::INTEGER AS place,
       bucket_no, token, contribution
FROM contributions
WHERE contribution > 0
QUALIFY place <= 5
"""

HOURLY_CLUSTER_SHARES = f"""
WITH {build_score_ctes()},
hours AS (SELECT left(date_time, 13) AS hour_text, * FROM scored),
cells AS (
    SELECT hour_text, cluster_id, count(row_id) AS members, avg(square_distance) AS mean_distance
    FROM (SELECT DISTINCT hour_text, unnest((SELECT list(cluster_id) FROM {_CLUSTERS})) AS cluster_id FROM hours)
    LEFT JOIN hours USING (hour_text, cluster_id)
    GROUP BY ALL
)
SELECT hour_text, cluster_id, members, members / sum(members) OVER (PARTITION BY hour_text) AS hour_share,
       sum(members) OVER (PARTITION BY cluster_id) / sum(members) OVER () AS overall_share, mean_distance
FROM cells
"""

DENSE_SCORES = """
WITH coordinates AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS axis, unnest(embedding)::DOUBLE AS value
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda value: isfinite(value))) = 64
),
centres AS (
    SELECT label::BIGINT AS cluster_id, axis, avg(value) AS mean FROM coordinates WHERE label IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT vec_id, cluster_id, round(sum((value - mean) ^ 2), 6) AS square_distance
    FROM coordinates JOIN centres USING (axis)
    GROUP BY vec_id, cluster_id
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY square_distance, cluster_id) = 1
)
SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY square_distance, vec_id) = 1 AS is_representative,
       rank() OVER (ORDER BY square_distance DESC) <= 5 AS is_outlier
FROM scored
"""
