"""DuckDB reference queries that the tests use to verify the output of the maintenance jobs."""

from tastesync.encoders.sql import IMAGE_EMBEDDINGS, TEXT_EMBEDDINGS, TEXT_WORDS_EXPR
from tastesync.plans.sql import UNPROCESSED_PAIRS, POINT_EMBEDDINGS

RESTORED_SERVING_ROWS = """
SELECT user_id, item_id, id AS point_id
FROM ledger AS l
SEMI JOIN user_vectors AS v ON v.namespace = l.user_id AND v.id = l.id
ANTI JOIN serving USING (user_id, item_id)
WHERE user_id <> '' AND item_id <> ''
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY created_at NULLS LAST, id) = 1
"""

COMPACTED_LEDGER = """
SELECT user_id, id, item_id, query_id, min(created_at) AS created_at,
       min(nullif(listing_id, '')) AS listing_id, count(*) AS n_appends
FROM ledger GROUP BY ALL
"""

FILLED_LEDGER = """
SELECT id, created_at, user_id, item_id, query_id, coalesce(own, other, listing_id) AS listing_id,
       CASE WHEN own IS NOT NULL THEN 'user_vectors'
            WHEN other IS NOT NULL THEN 'item_vectors' END AS filled_from
FROM (
    SELECT *,
           (
               SELECT nullif(v.metadata.listing_id, '') FROM user_vectors AS v
               WHERE lacking AND v.namespace = l.user_id AND v.id = l.id
           ) AS own,
           (
               SELECT min(nullif(v.metadata.listing_id, '')) FROM item_vectors AS v
               WHERE lacking AND v.id = l.id
           ) AS other
    FROM (SELECT *, item_id <> '' AND coalesce(listing_id, '') = '' AS lacking FROM ledger) AS l
)
"""

DUPLICATE_LISTINGS = """
SELECT user_id, point_id, listing_id,
       first(point_id) OVER (
           PARTITION BY user_id, listing_id ORDER BY published_at NULLS LAST, point_id
       ) AS kept_point_id
FROM (
    SELECT namespace AS user_id, id AS point_id, metadata.listing_id AS listing_id,
           (
               SELECT min(l.created_at) FROM ledger AS l
               WHERE l.user_id = v.namespace AND l.id = v.id
           ) AS published_at
    FROM user_vectors AS v
)
WHERE listing_id <> ''
QUALIFY point_id <> kept_point_id
"""

REFRESHED_VECTORS = """
WITH sources AS (
    FROM item_vectors WHERE metadata.updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY metadata.updated_at DESC, namespace) = 1
)
SELECT v.namespace, id, s.embedding, v.metadata.item_id AS item_id, s.metadata.price AS price,
       s.metadata.updated_at AS updated_at
FROM user_vectors AS v JOIN sources AS s USING (id)
WHERE (v.metadata.updated_at >= s.metadata.updated_at) IS NOT TRUE
"""

REENCODED_QUERY_VECTORS = f"""
WITH queries AS (
    SELECT namespace, id, metadata.query_id AS query_id, metadata.text AS text, embedding AS stored
    FROM user_vectors WHERE query_id IS NOT NULL AND text IS NOT NULL
),
texts AS (SELECT DISTINCT text FROM queries)
SELECT namespace, id, query_id, embedding FROM queries JOIN ({TEXT_EMBEDDINGS}) USING (text)
WHERE list_distance(stored, embedding) > 1e-5
"""

RESTORED_VECTORS = """
WITH held AS (SELECT namespace, id, metadata.listing_id AS listing_id FROM user_vectors),
recorded AS (
    SELECT user_id, id, item_id, min(nullif(listing_id, '')) AS named FROM ledger
    WHERE user_id <> '' AND item_id <> '' GROUP BY ALL
),
found AS (
    SELECT user_id AS namespace, v.id, item_id, v.metadata.listing_id AS listing_id, embedding
    FROM recorded AS r
    JOIN item_catalog AS c ON c.id = item_id
    JOIN item_vectors AS v ON v.namespace = category_type AND v.id = r.id
    WHERE v.metadata.listing_id <> '' AND (named IS NULL OR named = v.metadata.listing_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, v.id ORDER BY item_id, category_type) = 1
)
FROM found
ANTI JOIN held AS points USING (namespace, id)
ANTI JOIN held AS listings USING (namespace, listing_id)
QUALIFY row_number() OVER (PARTITION BY namespace, listing_id ORDER BY id) = 1
"""

REPAIRED_MISMATCHES = f"""
WITH logged AS (
    SELECT user_id, point_id, list(item_id) AS items FROM (FROM click_out UNION ALL FROM saved)
    WHERE item_id <> '' GROUP BY ALL
),
recopied AS (
    SELECT u.namespace AS user_id, point_id, s.embedding AS new_embedding,
           s.metadata.listing_id AS new_listing
    FROM user_vectors AS u JOIN ({POINT_EMBEDDINGS}) AS s ON point_id = u.id
    WHERE u.metadata.item_id <> '' AND NOT EXISTS (
        FROM item_vectors AS v WHERE v.id = u.id AND (v.embedding = u.embedding
            OR nullif(v.metadata.listing_id, '') = u.metadata.listing_id)
    )
),
stored AS (
    SELECT 'user_vectors' AS sink, namespace AS user_id, id AS point_id,
           metadata.item_id AS old_item_id, metadata.listing_id AS old_listing,
           embedding AS old_embedding
    FROM user_vectors
    UNION ALL SELECT 'ledger', user_id, id, item_id, listing_id, NULL FROM ledger
    UNION ALL SELECT 'serving', user_id, point_id, item_id, NULL, NULL FROM serving
)
SELECT sink, user_id, point_id, old_item_id,
       if(NOT list_contains(items, old_item_id), list_min(items), old_item_id) AS item_id,
       if(sink <> 'serving' AND new_embedding IS NOT NULL, new_listing, old_listing) AS listing_id,
       if(sink = 'user_vectors', coalesce(new_embedding, old_embedding), NULL) AS embedding
FROM stored LEFT JOIN logged USING (user_id, point_id) LEFT JOIN recopied USING (user_id, point_id)
WHERE user_id <> '' AND point_id <> '' AND old_item_id <> '' AND (
    item_id <> old_item_id OR listing_id IS DISTINCT FROM old_listing OR embedding <> old_embedding
)
"""

ROLLED_BACK_COUNTS = """
WITH undone AS (FROM ledger WHERE created_at >= '2025-01-15'),
remaining AS (FROM ledger WHERE created_at < '2025-01-15' OR created_at IS NULL),
judged AS (
    SELECT *,
           EXISTS (FROM undone AS l
                   WHERE l.user_id = s.user_id AND l.item_id = s.item_id AND l.id = s.point_id)
           AND NOT EXISTS (FROM remaining AS l
                   WHERE l.user_id = s.user_id AND l.item_id = s.item_id AND l.id = s.point_id)
           AS deleted
    FROM serving AS s
),
effects AS (
    SELECT user_id, 'ledger' AS kind FROM undone
    UNION ALL SELECT user_id, 'serving' FROM judged WHERE deleted
    UNION ALL SELECT user_id, 'vector' FROM (SELECT namespace AS user_id, id FROM user_vectors)
        SEMI JOIN undone USING (user_id, id) ANTI JOIN remaining USING (user_id, id)
    UNION ALL SELECT user_id, 'reopened'
        FROM (SELECT DISTINCT user_id, item_id FROM undone WHERE user_id <> '' AND item_id <> '')
        ANTI JOIN remaining USING (user_id, item_id)
        ANTI JOIN (FROM judged WHERE NOT deleted) USING (user_id, item_id)
)
SELECT user_id, count(*) FILTER (kind = 'ledger') AS n_ledger,
       count(*) FILTER (kind = 'vector') AS n_vectors,
       count(*) FILTER (kind = 'serving') AS n_serving,
       count(*) FILTER (kind = 'reopened') AS n_reopened
FROM effects GROUP BY user_id
"""

RETIRED_ITEM_COUNTS = """
SELECT user_id, count(*) FILTER (is_vector AND retired) AS n_vectors_deleted,
       count(*) FILTER (NOT is_vector AND retired) AS n_serving_deleted,
       count(*) FILTER (is_vector AND NOT retired) AS n_vectors_left
FROM (
    SELECT *, coalesce(item_id, '') <> ''
              AND NOT EXISTS (FROM item_catalog WHERE id = item_id) AS retired
    FROM (
        SELECT namespace AS user_id, metadata.item_id AS item_id, TRUE AS is_vector
        FROM user_vectors
        UNION ALL SELECT user_id, item_id, FALSE FROM serving
    )
)
GROUP BY user_id HAVING bool_or(retired)
"""

INACTIVE_USER_COUNTS = """
WITH active AS (
    FROM (
        SELECT user_id, received_at FROM click_out
        UNION ALL SELECT user_id, received_at FROM saved
        UNION ALL SELECT user_id, received_at FROM search_queries
        UNION ALL SELECT user_id, received_at FROM pin_queries
    )
    WHERE received_at >= TIMESTAMP '2025-02-15'
)
SELECT user_id, count(*) FILTER (sink = 1) AS n_vectors, count(*) FILTER (sink = 2) AS n_ledger,
       count(*) FILTER (sink = 3) AS n_serving
FROM (
    SELECT namespace AS user_id, 1 AS sink FROM user_vectors
    UNION ALL SELECT user_id, 2 FROM ledger
    UNION ALL SELECT user_id, 3 FROM serving
)
ANTI JOIN active USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

MISPLACED_VECTORS = """
WITH homes AS (
    SELECT listing_id, min(category_type) AS home FROM item_catalog
    WHERE listing_id <> '' AND category_type <> ''
    GROUP BY listing_id HAVING count(DISTINCT category_type) = 1
)
SELECT namespace, id, home,
       if(
           EXISTS (FROM item_vectors AS t WHERE t.namespace = home AND t.id = v.id)
           OR namespace > min(namespace) OVER (PARTITION BY id, home),
           'dropped', 'moved'
       ) AS action
FROM item_vectors AS v JOIN homes ON homes.listing_id = v.metadata.listing_id
WHERE home <> namespace
"""

BACKFILLED_ITEM_VECTORS = f"""
WITH missing AS (
    SELECT listing_id, category_type AS namespace, image_location AS url, title AS text
    FROM item_catalog AS c ANTI JOIN item_vectors AS v ON v.metadata.listing_id = c.listing_id
    WHERE category_type <> '' AND listing_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY listing_id
        ORDER BY created_at DESC NULLS LAST, category_type, image_location NULLS LAST,
                 title NULLS LAST
    ) = 1
),
photos AS ({IMAGE_EMBEDDINGS}),
texts AS (SELECT DISTINCT text FROM missing WHERE len({TEXT_WORDS_EXPR}) > 0)
SELECT listing_id, namespace, 'image' AS origin, embedding FROM missing JOIN photos USING (url)
UNION ALL
SELECT listing_id, namespace, 'title', embedding
FROM missing ANTI JOIN photos USING (url) JOIN ({TEXT_EMBEDDINGS}) USING (text)
"""

REBUILT_PAIRS = f"""
SELECT user_id, item_id, point_id, embedding, metadata
FROM (WITH done AS (FROM ledger LIMIT 0) {UNPROCESSED_PAIRS})
JOIN item_vectors ON namespace = category_type AND id = point_id
WHERE user_id <> '' AND item_id <> '' AND metadata.listing_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY user_id, metadata.listing_id ORDER BY interaction_type, item_id
) = 1
"""

REBUILD_CHANGES = f"""
WITH targets AS (
    SELECT user_id AS namespace, point_id AS id, embedding, struct_insert(
        metadata, user_id := user_id, item_id := item_id, query_id := NULL::TEXT, text := NULL::TEXT
    ) AS metadata
    FROM ({REBUILT_PAIRS})
    QUALIFY row_number() OVER (PARTITION BY user_id, point_id ORDER BY item_id) = 1
)
SELECT namespace, id,
       CASE WHEN s.id IS NULL THEN 'insert'
            WHEN t.id IS NULL THEN if(s.metadata.query_id IS NULL, 'delete', NULL)
            WHEN t.embedding <> s.embedding OR t.metadata IS DISTINCT FROM s.metadata THEN 'replace'
       END AS action,
       t.metadata.item_id, t.metadata.listing_id, t.embedding
FROM targets AS t FULL JOIN user_vectors AS s USING (namespace, id)
WHERE action IS NOT NULL
"""
