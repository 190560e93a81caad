"""DuckDB reference queries used in tests to validate the exact and approximate insight jobs."""

from tastesync.plans.sql import INTERACTION_LOG, POINT_EMBEDDINGS

MEAN_EMBEDDING = f"[{', '.join(f'avg(embedding[{i}]::DOUBLE)' for i in range(1, 65))}]"

TASTES = f"""
SELECT * EXCLUDE mean_length,
       sqrt(list_dot_product(taste, taste)) / nullif(mean_length, 0) AS coherence
FROM (
    SELECT namespace AS user_id, count(*) AS n_vectors, count(metadata.query_id) AS n_query_vectors,
           {MEAN_EMBEDDING} AS taste,
           avg(sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]))) AS mean_length
    FROM user_vectors GROUP BY namespace
)
"""

BACKTESTED_TASTES = f"""
WITH items AS (
    SELECT namespace, id, embedding::DOUBLE[] AS vector FROM item_vectors
    WHERE list_dot_product(vector, vector) > 0
),
users AS (FROM ({TASTES}) WHERE list_dot_product(taste, taste) > 0),
later AS (
    SELECT DISTINCT user_id, point_id AS id FROM ({INTERACTION_LOG}) AS l
    WHERE received_at >= '2025-01-21'
      AND NOT EXISTS (FROM user_vectors AS u WHERE u.namespace = l.user_id AND u.id = l.point_id)
),
chance AS (
    SELECT user_id, namespace, avg(list_cosine_similarity(taste, vector)) AS level
    FROM users, items GROUP BY ALL
)
SELECT user_id, count(*) AS n_points, avg(list_cosine_similarity(taste, vector)) AS cosine,
       avg(level) AS baseline
FROM later
JOIN (FROM items QUALIFY row_number() OVER (PARTITION BY id ORDER BY namespace) = 1) USING (id)
JOIN users USING (user_id) JOIN chance USING (user_id, namespace)
GROUP BY user_id
"""

CATEGORY_AFFINITY = f"""
WITH categories AS (
    SELECT id AS item_id, category_type FROM item_catalog WHERE category_type <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY created_at DESC NULLS LAST, category_type
    ) = 1
),
pairs AS (
    SELECT user_id, item_id,
           (epoch_us(TIMESTAMP '2025-03-01') - epoch_us(max(created_at))) / 86400e6 AS age
    FROM ({INTERACTION_LOG}) WHERE user_id <> '' AND created_at < TIMESTAMP '2025-03-01'
    GROUP BY ALL
)
SELECT *, score / sum(score) OVER (PARTITION BY user_id) AS share
FROM (
    SELECT user_id, category_type, count(*) AS n_items, sum(pow(0.5, age / 14)) AS score
    FROM pairs JOIN categories USING (item_id) GROUP BY ALL
)
"""

WEEKLY_DRIFT = f"""
WITH weeks AS (
    SELECT user_id, week_start, count(*) AS n_points, {MEAN_EMBEDDING} AS taste
    FROM (
        SELECT DISTINCT user_id, date_trunc('week', created_at)::DATE AS week_start, point_id
        FROM ({INTERACTION_LOG}) WHERE user_id <> '' AND created_at IS NOT NULL
    )
    JOIN ({POINT_EMBEDDINGS}) USING (point_id)
    GROUP BY user_id, week_start
)
SELECT a.user_id, a.week_start, a.n_points, b.week_start AS previous_week,
       list_dot_product(a.taste, b.taste) / nullif(
           sqrt(list_dot_product(a.taste, a.taste) * list_dot_product(b.taste, b.taste)), 0
       ) AS cosine
FROM weeks AS a ASOF LEFT JOIN weeks AS b ON a.user_id = b.user_id AND a.week_start > b.week_start
"""

DISTINCT_CLICKS = """
SELECT DISTINCT user_id, item_id, created_at FROM click_out
WHERE user_id <> '' AND item_id <> '' AND created_at IS NOT NULL
"""

ATTRIBUTED_CLICKS = f"""
WITH searches AS (
    SELECT DISTINCT user_id, id AS query_id, created_at AS asked_at FROM search_queries
    WHERE user_id <> '' AND created_at IS NOT NULL
),
credited AS (
    SELECT user_id, query_id, item_id, created_at
    FROM ({DISTINCT_CLICKS}) JOIN searches USING (user_id)
    WHERE created_at BETWEEN asked_at AND asked_at + INTERVAL 30 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id, created_at ORDER BY asked_at DESC, query_id DESC
    ) = 1
)
SELECT user_id, query_id, count(item_id) AS n_clicks, count(DISTINCT item_id) AS n_items,
       first(item_id ORDER BY created_at, item_id) AS first_item_id
FROM searches LEFT JOIN credited USING (user_id, query_id)
GROUP BY user_id, query_id
"""

NEXT_ITEMS = f"""
WITH steps AS (
    SELECT user_id, item_id, lead(item_id) OVER w AS next_item_id,
           lead(created_at) OVER w <= created_at + INTERVAL 30 MINUTE AS soon
    FROM ({DISTINCT_CLICKS})
    WINDOW w AS (PARTITION BY user_id ORDER BY created_at, item_id)
),
counted AS (
    SELECT item_id, next_item_id, count(DISTINCT user_id) AS n_users, count(*) AS n_transitions
    FROM steps WHERE soon AND item_id <> next_item_id GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (
           PARTITION BY item_id ORDER BY n_users DESC, n_transitions DESC, next_item_id
       ))::INTEGER AS next_rank,
       next_item_id, n_users, n_transitions
FROM counted QUALIFY next_rank <= 5
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT 'i' || item_id AS a, 'p' || point_id AS b FROM ({INTERACTION_LOG})
    UNION SELECT 'i' || id, 'l' || listing_id FROM item_catalog
    UNION SELECT 'p' || id, 'l' || metadata.listing_id FROM item_vectors
),
edges AS (
    FROM (SELECT a, b FROM links UNION SELECT b, a FROM links)
    WHERE length(a) > 1 AND length(b) > 1
),
items AS (SELECT item_id FROM ({INTERACTION_LOG}) UNION SELECT id FROM item_catalog),
reached(item_id, node) AS (
    SELECT item_id, 'i' || item_id FROM items WHERE item_id <> ''
    UNION SELECT item_id, b FROM reached JOIN edges ON a = node
)
SELECT item_id, min(node[2:]) AS group_id, count(*) AS n_items
FROM reached WHERE node LIKE 'i%' GROUP BY item_id
"""

ITEM_PAGE_RANK = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT 'u' || user_id AS a, 'i' || item_id AS b FROM ({INTERACTION_LOG})
    WHERE user_id <> '' AND item_id <> ''
),
edges AS (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs),
scores(step, node, degree, score) AS (
    SELECT 0, a, count(*), 1::DOUBLE FROM edges GROUP BY a
    UNION ALL
    SELECT step + 1, b, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN edges ON a = node WHERE step < 10 GROUP BY step, b
)
SELECT node[2:] AS item_id, degree AS n_users, score FROM scores WHERE step = 10 AND node LIKE 'i%'
"""

_PROPAGATION_STEP = f"""
users_{{step}} AS (
    SELECT user_id, {MEAN_EMBEDDING} AS embedding
    FROM links JOIN (FROM stored UNION ALL FROM points_{{before}}) USING (point_id) GROUP BY user_id
),
points_{{step}} AS (
    SELECT point_id, {MEAN_EMBEDDING} AS embedding
    FROM open_links JOIN users_{{step}} USING (user_id) GROUP BY point_id
)
"""

ESTIMATED_POINTS = f"""
WITH links AS (
    SELECT DISTINCT user_id, point_id FROM ({INTERACTION_LOG})
    WHERE user_id <> '' AND point_id <> ''
),
stored AS (SELECT point_id, embedding::DOUBLE[] AS embedding FROM ({POINT_EMBEDDINGS})),
open_links AS (FROM links ANTI JOIN stored USING (point_id)),
points_0 AS (FROM stored LIMIT 0),
{",".join(_PROPAGATION_STEP.format(step=step, before=step - 1) for step in (1, 2, 3))}
SELECT point_id, count(*) AS n_users, first(embedding) AS estimate
FROM open_links LEFT JOIN points_3 USING (point_id) GROUP BY point_id
"""

EXACT_SEEN_PAIRS = f"""
SELECT DISTINCT user_id, item_id, seen IS NOT NULL AS seen
FROM ({INTERACTION_LOG})
LEFT JOIN (
    SELECT user_id, item_id, TRUE AS seen FROM ledger
    UNION SELECT user_id, item_id, TRUE FROM serving
) USING (user_id, item_id)
WHERE user_id <> '' AND item_id <> ''
"""

EXACT_REACH = f"""
SELECT category_type, week_start, count(DISTINCT user_id) AS n_users
FROM (
    SELECT user_id, category_type, date_trunc('week', l.created_at)::DATE AS week_start
    FROM ({INTERACTION_LOG}) AS l JOIN item_catalog ON id = item_id
    WHERE user_id <> '' AND l.created_at IS NOT NULL AND category_type <> ''
)
GROUP BY CUBE (category_type, week_start) HAVING count(*) > 0
"""

EXACT_KEY_COUNTS = f"""
SELECT key_column, key_value, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY key_column))::BIGINT AS n_total
FROM (
    SELECT unnest(['user_id', 'item_id', 'point_id']) AS key_column,
           unnest([user_id, item_id, point_id]) AS key_value
    FROM ({INTERACTION_LOG})
)
WHERE key_value <> '' GROUP BY key_column, key_value
"""
