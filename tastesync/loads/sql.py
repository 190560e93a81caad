"""DuckDB reference queries that tests use as the expected output of the bulk load jobs."""

from tastesync.encoders.sql import VALID_IMAGES
from tastesync.plans.sql import INTERACTION_LOG, POINT_EMBEDDINGS, WANTED_VECTOR_KEYS

UPSERTED_USER_VECTORS = f"""
WITH batch AS (
    SELECT user_id AS namespace, point_id AS id, embedding, item_id, metadata.listing_id
    FROM (
        SELECT user_id, point_id, min(item_id) AS item_id
        FROM saved WHERE user_id <> '' AND item_id <> '' GROUP BY ALL
    )
    JOIN ({POINT_EMBEDDINGS}) USING (point_id)
)
SELECT *, 'replaced' AS action FROM batch SEMI JOIN user_vectors USING (namespace, id)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN user_vectors USING (namespace, id)
UNION ALL
SELECT namespace, id, embedding, metadata.item_id, metadata.listing_id, 'kept'
FROM user_vectors ANTI JOIN batch USING (namespace, id)
"""

UPSERTED_SERVING = """
WITH batch AS (
    SELECT user_id, item_id, point_id FROM saved
    WHERE user_id <> '' AND item_id <> '' AND point_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY received_at DESC, point_id DESC
    ) = 1
)
SELECT *, 'replaced' AS action FROM batch SEMI JOIN serving USING (user_id, item_id)
UNION ALL SELECT *, 'inserted' FROM batch ANTI JOIN serving USING (user_id, item_id)
UNION ALL SELECT *, 'kept' FROM serving ANTI JOIN batch USING (user_id, item_id)
"""

SALVAGE_OUTCOMES = """
SELECT user_id, item_id, point_id, received_at,
       CASE WHEN (user_id <> '' AND item_id <> '' AND point_id <> '') IS NOT TRUE
            THEN 'missing_field'
            WHEN EXISTS (FROM serving AS t WHERE t.user_id = s.user_id AND t.item_id = s.item_id)
            THEN 'exists'
            WHEN row_number() OVER (
                PARTITION BY user_id, item_id, point_id <> '' ORDER BY received_at, point_id
            ) > 1
            THEN 'repeated'
            ELSE 'inserted' END AS outcome
FROM saved AS s
"""

FETCH_OUTCOMES = f"""
SELECT url,
       CASE WHEN status IS NULL THEN 'unreachable' WHEN status <> 200 THEN 'http_error'
            WHEN width IS NULL THEN 'bad_image' ELSE 'ok' END AS outcome,
       width, height, octet_length(good.content) AS n_bytes
FROM (
    SELECT image_location AS url FROM image_rows
    UNION SELECT image_location FROM item_catalog
    UNION SELECT image_url FROM search_queries
)
LEFT JOIN image_files USING (url) LEFT JOIN ({VALID_IMAGES}) AS good USING (url)
WHERE url <> ''
"""

LOOKUP_ANSWERS = f"""
SELECT namespace, id, embedding IS NOT NULL AS found, embedding, metadata.listing_id AS listing_id
FROM ({WANTED_VECTOR_KEYS}) LEFT JOIN item_vectors USING (namespace, id)
"""

UPLOAD_REPORT = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY namespace ORDER BY id) - 1 AS n FROM user_vectors
),
calls AS (
    SELECT namespace, count(*) AS size,
           bool_or(metadata IS NULL OR (list_min(embedding) = 0 AND list_max(embedding) = 0))
               AS refused
    FROM numbered GROUP BY namespace, n // 100
)
SELECT namespace AS user_id, count(*) AS n_calls, sum(if(refused, 0, size))::BIGINT AS n_stored,
       sum(if(refused, size, 0))::BIGINT AS n_refused, NOT bool_or(refused) AS succeeded
FROM calls GROUP BY namespace
"""

# Assumes the store rejects null and empty point ids.
CLIENT_LOAD_OUTCOMES = f"""
WITH batch AS (
    SELECT user_id, item_id, point_id FROM ({INTERACTION_LOG}) WHERE user_id <> '' AND item_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY received_at, point_id NULLS LAST
    ) = 1
),
calls AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY item_id) - 1) // 100 AS call_no,
           coalesce(point_id, '') = '' AS is_bad
    FROM batch
),
old AS (SELECT user_id, item_id, min(point_id) AS old_point, TRUE AS held FROM serving GROUP BY ALL)
SELECT user_id, item_id, point_id,
       CASE WHEN NOT bool_or(is_bad) OVER (PARTITION BY user_id, call_no) THEN 'upserted'
            WHEN is_bad THEN 'invalid' WHEN held THEN 'exists' ELSE 'inserted' END AS outcome,
       if(outcome IN ('upserted', 'inserted'), point_id, old_point) AS stored_point_id
FROM calls LEFT JOIN old USING (user_id, item_id)
"""

VECTORS_OF_CATALOG_CATEGORIES = """
SELECT namespace, v.id, embedding, metadata.listing_id AS listing_id
FROM item_vectors AS v SEMI JOIN item_catalog ON category_type = namespace
"""
