"""DuckDB reference queries giving each stream's expected result after a full replay, for tests."""

from tastesync.encoders.sql import IMAGE_EMBEDDINGS
from tastesync.insights.sql import MEAN_EMBEDDING
from tastesync.plans.sql import INTERACTION_LOG, POINT_EMBEDDINGS

PAIRS_PUBLISHED_ON_ARRIVAL = f"""
WITH firsts AS (
    SELECT user_id, item_id, point_id, listing_id, received_at, embedding, interaction_type
    FROM ({INTERACTION_LOG})
    JOIN (SELECT *, metadata.listing_id AS listing_id FROM item_vectors) AS v ON v.id = point_id
    SEMI JOIN item_catalog AS c ON c.id = item_id AND c.category_type = v.namespace
    ANTI JOIN serving USING (user_id, item_id)
    ANTI JOIN ledger AS pairs USING (user_id, item_id)
    ANTI JOIN ledger AS listings USING (user_id, listing_id)
    WHERE user_id <> '' AND item_id <> '' AND listing_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY received_at, interaction_type, point_id, namespace
    ) = 1
)
SELECT * EXCLUDE interaction_type FROM firsts
QUALIFY row_number() OVER (
    PARTITION BY user_id, listing_id ORDER BY received_at, interaction_type, item_id
) = 1
"""

PHOTO_SEARCH_VECTORS = f"""
SELECT user_id, query_id, image_url, embedding
FROM (SELECT DISTINCT user_id, id AS query_id, image_url FROM search_queries WHERE user_id <> '')
ANTI JOIN ledger USING (user_id, query_id)
JOIN ({IMAGE_EMBEDDINGS}) ON url = image_url
"""

VECTOR_WAIT_TIMES = """
SELECT *, ready_at > clicked_at AS waited
FROM (
    SELECT user_id, point_id, min(received_at) AS clicked_at,
           min(greatest(received_at, coalesce(metadata.created_at, received_at))) AS ready_at
    FROM click_out JOIN item_vectors ON id = point_id
    WHERE user_id <> '' AND point_id <> '' GROUP BY ALL
)
"""

COUNTED_INTERACTIONS = f"""
SELECT interaction_type, user_id, item_id, point_id, count(*) AS n_rows,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ({INTERACTION_LOG}) WHERE point_id IS NOT NULL GROUP BY ALL
"""

LATEST_SEARCHES = """
SELECT user_id, image_url, text,
       first(id ORDER BY created_at DESC NULLS LAST, id DESC) AS query_id,
       max(created_at) AS created_at, count(DISTINCT id) AS n_asked
FROM search_queries WHERE user_id <> '' GROUP BY user_id, image_url, text
"""

SAVED_TASTE_VECTORS = f"""
SELECT user_id, count(*) AS n_points, {MEAN_EMBEDDING} AS taste
FROM (SELECT DISTINCT user_id, point_id FROM saved WHERE user_id <> '')
JOIN ({POINT_EMBEDDINGS}) USING (point_id)
GROUP BY user_id
"""

ON_TIME_EVENTS = f"""
SELECT DISTINCT interaction_type = 'click_out' AS is_click, user_id, item_id, created_at
FROM ({INTERACTION_LOG})
WHERE user_id <> '' AND item_id <> '' AND received_at <= created_at + INTERVAL 24 HOUR
"""

HOURLY_CATEGORY_ACTIVITY = f"""
SELECT date_trunc('hour', created_at) AS hour_start, coalesce(category, 'unknown') AS category_type,
       count(*) FILTER (is_click) AS n_clicks, count(*) FILTER (NOT is_click) AS n_saves,
       count(DISTINCT user_id) AS n_users
FROM ({ON_TIME_EVENTS})
LEFT JOIN (
    SELECT id, min(nullif(category_type, '')) AS category FROM item_catalog GROUP BY id
) ON id = item_id
GROUP BY ALL
"""

TRENDING_ITEMS = f"""
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY n_users DESC, item_id))::INTEGER
           AS trend_rank,
       item_id, n_users
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(6 * n) AS window_start, item_id,
           count(DISTINCT user_id) AS n_users
    FROM ({ON_TIME_EVENTS}), range(4) AS earlier(n) WHERE is_click GROUP BY ALL
)
QUALIFY trend_rank <= 10
"""

SESSIONS = f"""
WITH gaps AS (
    SELECT *, (created_at <= lag(created_at) OVER w + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM ({ON_TIME_EVENTS}) WINDOW w AS (PARTITION BY user_id ORDER BY created_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no
    FROM gaps
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) FILTER (is_click) AS n_clicks, count(*) FILTER (NOT is_click) AS n_saves,
       count(DISTINCT item_id) AS n_items
FROM numbered GROUP BY user_id, session_no
"""

SAVES_WITH_CLICKS = f"""
WITH timely AS ({ON_TIME_EVENTS})
SELECT s.user_id, s.item_id, s.created_at AS saved_at, max(c.created_at) AS clicked_at
FROM timely AS s
LEFT JOIN timely AS c
  ON c.is_click AND c.user_id = s.user_id AND c.item_id = s.item_id
 AND c.created_at BETWEEN s.created_at - INTERVAL 24 HOUR AND s.created_at
WHERE NOT s.is_click GROUP BY ALL
"""
