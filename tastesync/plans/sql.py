"""DuckDB reference queries for the feeds and reports. Tests compare job output against them."""

from tastesync.encoders.sql import VALID_IMAGES, TEXT_WORDS_EXPR


def derived_id(kind: str, columns: str) -> str:
    """Return the SQL for ``functions.keys.deterministic_id`` over space-separated column names."""
    parts = (
        f"coalesce(length({c}::TEXT) || ':' || {c}::TEXT, '-')" for c in columns.split()
    )
    return f"left(sha256(concat_ws('|', '{kind}', {', '.join(parts)})), 32)"


INTERACTION_LOG = """
SELECT *, 'click_out' AS interaction_type FROM click_out
UNION ALL SELECT *, 'saved' FROM saved
"""

POINT_EMBEDDINGS = """
SELECT id AS point_id, embedding, metadata FROM item_vectors
QUALIFY row_number() OVER (PARTITION BY id ORDER BY namespace) = 1
"""

DISTINCT_INTERACTIONS = f"""
SELECT DISTINCT user_id, item_id, point_id, interaction_type
FROM ({INTERACTION_LOG}) WHERE point_id IS NOT NULL
"""

SEEN_PAIRS = "SELECT DISTINCT user_id, item_id FROM serving"

# Requires a relation done(user_id, item_id) containing the pairs to exclude.
UNPROCESSED_PAIRS = f"""
SELECT user_id, item_id, point_id, interaction_type, category_type
FROM ({DISTINCT_INTERACTIONS}) JOIN item_catalog ON id = item_id
ANTI JOIN done USING (user_id, item_id)
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY interaction_type, point_id, category_type NULLS LAST
) = 1
"""

PENDING_INTERACTIONS = f"WITH done AS (FROM ledger) {UNPROCESSED_PAIRS}"

PENDING_PAIRS = f"FROM ({PENDING_INTERACTIONS}) WHERE user_id <> '' AND item_id <> ''"

UNSERVED_PAIRS = f"FROM ({PENDING_PAIRS}) ANTI JOIN serving USING (user_id, item_id)"

PENDING_PAGE = (
    f"SELECT * FROM ({PENDING_PAIRS}) ORDER BY user_id, item_id LIMIT 100 OFFSET 200"
)

MIDDLE_LOG_PAGE = f"""
SELECT received_at, interaction_type, user_id, item_id, point_id, created_at
FROM (SELECT DISTINCT * FROM ({INTERACTION_LOG}))
QUALIFY (row_number() OVER (
    ORDER BY received_at, interaction_type, user_id NULLS FIRST, item_id NULLS FIRST,
             point_id NULLS FIRST, created_at NULLS FIRST
) - 1) // 100 = count(*) OVER () // 200
"""

USER_BUNDLES = f"""
SELECT user_id, (n // 100)::INTEGER AS bundle_no, count(*)::INTEGER AS n_items,
       list(struct_pack(item_id, point_id, interaction_type, category_type) ORDER BY n) AS entries
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY item_id) - 1 AS n
    FROM ({PENDING_PAIRS})
)
GROUP BY ALL
"""

LOOKUP_REQUESTS = f"""
SELECT user_id, category_type AS namespace, (n // 100)::INTEGER AS request_no,
       list(point_id ORDER BY n) AS point_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, category_type ORDER BY point_id) - 1 AS n
    FROM ({UNSERVED_PAIRS})
)
GROUP BY ALL
"""

_RANKED_QUERIES = """
SELECT user_id, {pin}, text, created_at, received_at, id AS query_id, NULL::TEXT AS item_id,
       row_number() OVER (
           PARTITION BY user_id, {pin}, text ORDER BY created_at DESC NULLS LAST, id DESC
       ) AS n
FROM (SELECT DISTINCT * FROM {log}) AS q
WHERE NOT EXISTS (FROM ledger AS l WHERE l.user_id = q.user_id AND l.query_id = q.id)
"""
RANKED_SEARCH_QUERIES = _RANKED_QUERIES.format(log="search_queries", pin="image_url")
RANKED_PIN_QUERIES = _RANKED_QUERIES.format(log="pin_queries", pin="pin_id")

PENDING_SEARCH_QUERIES = (
    f"SELECT * EXCLUDE n FROM ({RANKED_SEARCH_QUERIES}) WHERE n = 1"
)

PENDING_PIN_QUERIES = f"SELECT * EXCLUDE n FROM ({RANKED_PIN_QUERIES}) WHERE n = 1"

QUERY_PAGES = f"""
SELECT n // 50 AS page_no, (n % 50)::INTEGER AS slot, user_id, query_id, text
FROM (
    SELECT *, row_number() OVER (ORDER BY user_id NULLS LAST, query_id) - 1 AS n
    FROM ({PENDING_SEARCH_QUERIES})
)
"""

DRAIN_SCHEDULE = f"""
SELECT user_id, query_id, n::INTEGER AS run_no FROM ({RANKED_PIN_QUERIES}) WHERE user_id <> ''
"""

WANTED_VECTOR_KEYS = f"""
SELECT DISTINCT category_type AS namespace, point_id AS id
FROM ({DISTINCT_INTERACTIONS}) JOIN item_catalog AS c ON c.id = item_id
WHERE category_type IS NOT NULL
"""

FETCHED_VECTORS = f"""
SELECT * FROM item_vectors SEMI JOIN ({WANTED_VECTOR_KEYS}) USING (namespace, id)
"""

OWNER_STAMPED_METADATA = """struct_pack(
    listing_id := metadata.listing_id, title := metadata.title, brand := metadata.brand,
    price := metadata.price, created_at := metadata.created_at, updated_at := metadata.updated_at,
    user_id := user_id, item_id := item_id
)"""

FETCHED_PAIRS = f"""
SELECT p.*, embedding, metadata, metadata.listing_id AS listing_id
FROM ({UNSERVED_PAIRS}) AS p JOIN item_vectors ON namespace = category_type AND id = point_id
"""

VECTOR_DATASET = f"""
SELECT user_id, item_id, point_id, embedding, {OWNER_STAMPED_METADATA} AS metadata
FROM ({FETCHED_PAIRS})
"""

TEXT_DATASET = f"""
SELECT user_id,
       {derived_id("text", "id user_id image_url text created_at received_at")} AS point_id,
       text, len({TEXT_WORDS_EXPR})::INTEGER AS n_words,
       struct_pack(id, user_id, image_url, text, created_at, received_at) AS metadata
FROM search_queries WHERE n_words > 3
"""

IMAGE_DATASET = f"""
SELECT user_id, item_id, image_location, listing_id,
       {derived_id("image", "user_id item_id image_location listing_id")} AS point_id, content
FROM image_rows ANTI JOIN serving USING (user_id, item_id)
JOIN ({VALID_IMAGES}) ON url = image_location
"""

PUBLISHED_PAIRS = f"""
FROM ({FETCHED_PAIRS}) ANTI JOIN ledger USING (user_id, listing_id)
WHERE listing_id <> ''
QUALIFY row_number() OVER (PARTITION BY user_id, listing_id ORDER BY interaction_type, item_id) = 1
"""

VECTOR_RECORDS = f"""
SELECT user_id AS namespace, point_id AS id, embedding, {OWNER_STAMPED_METADATA} AS metadata
FROM ({PUBLISHED_PAIRS})
QUALIFY row_number() OVER (PARTITION BY user_id, point_id ORDER BY item_id) = 1
"""

USER_REPORT = f"""
SELECT user_id, count(*) AS n_pending, count(f.point_id) AS n_fetched,
       count(i.point_id) AS n_inserted
FROM ({PENDING_PAIRS})
LEFT JOIN ({FETCHED_PAIRS}) AS f USING (user_id, item_id)
LEFT JOIN ({PUBLISHED_PAIRS}) AS i USING (user_id, item_id)
GROUP BY user_id
"""

RUN_SUMMARY = f"""
SELECT count(*) FILTER (n_fetched > 0) AS users_attempted,
       count(*) FILTER (n_inserted > 0) AS users_succeeded,
       coalesce(sum(n_inserted), 0)::BIGINT AS rows_inserted,
       if(users_attempted = 0, 0, users_succeeded / users_attempted) AS success_rate
FROM ({USER_REPORT})
"""

RUN_PROGRESS = f"""
SELECT user_id, n_inserted, total_users, total_inserted,
       if(total_users = 0, 0, total_succeeded / total_users) AS success_rate
FROM (
    SELECT *, count(*) FILTER (n_fetched > 0) OVER so_far AS total_users,
           count(*) FILTER (n_inserted > 0) OVER so_far AS total_succeeded,
           (sum(n_inserted) OVER so_far)::BIGINT AS total_inserted
    FROM ({USER_REPORT})
    WINDOW so_far AS (ORDER BY user_id)
)
"""
