"""DuckDB reference SQL for the sync jobs' output. The tests compare job results against it."""

from tastesync.encoders.sql import IMAGE_EMBEDDINGS, QUERY_TEXT_EMBEDDINGS
from tastesync.plans.sql import (
    IMAGE_DATASET,
    INTERACTION_LOG,
    PENDING_PIN_QUERIES,
    PENDING_SEARCH_QUERIES,
    PUBLISHED_PAIRS,
    RUN_SUMMARY,
    UNSERVED_PAIRS,
    USER_REPORT,
    VECTOR_RECORDS,
    derived_id,
)

_STORED_EMBEDDING = (
    "first(embedding) OVER (PARTITION BY user_id, point_id ORDER BY item_id)"
)

# One run over source rows whose timestamp satisfies {seen}, excluding pairs and listings in {done}.
_ITEM_RUN = f"""
SELECT user_id, item_id, point_id, listing_id, embedding
FROM (
    SELECT user_id, item_id, point_id, interaction_type, category_type
    FROM ({INTERACTION_LOG}) JOIN item_catalog AS c ON id = item_id
    ANTI JOIN {{done}} USING (user_id, item_id)
    WHERE user_id <> '' AND item_id <> '' AND point_id IS NOT NULL
      AND (received_at {{seen}}) AND (c.created_at {{seen}})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY interaction_type, point_id, category_type NULLS LAST
    ) = 1
)
JOIN (SELECT *, metadata.listing_id AS listing_id FROM item_vectors)
  ON namespace = category_type AND id = point_id
ANTI JOIN {{done}} USING (user_id, listing_id)
WHERE listing_id <> '' AND (metadata.created_at {{seen}})
QUALIFY row_number() OVER (PARTITION BY user_id, listing_id ORDER BY interaction_type, item_id) = 1
"""
_ANY_TIME_PREDICATE = "IS NULL OR TRUE"
_BEFORE_FEBRUARY_PREDICATE = "< TIMESTAMP '2025-02-01'"

PUBLISHED_ITEM_VECTORS = f"""
SELECT user_id, item_id, point_id, listing_id, {_STORED_EMBEDDING} AS embedding,
       TIMESTAMP '2025-03-01' AS created_at
FROM ({PUBLISHED_PAIRS})
"""

FIRST_RUN_VECTORS = f"""
WITH no_rows AS (FROM ledger LIMIT 0)
SELECT user_id, item_id, point_id, listing_id, {_STORED_EMBEDDING} AS embedding
FROM ({_ITEM_RUN.format(done="no_rows", seen=_ANY_TIME_PREDICATE)})
"""

SINK_ROWS_AFTER_RUN = f"""
WITH published AS ({PUBLISHED_PAIRS})
SELECT user_id, count(*) FILTER (sink = 'vectors') AS n_vectors,
       count(*) FILTER (sink IN ('ledger', 'both')) AS n_ledger,
       count(*) FILTER (sink IN ('serving', 'both')) AS n_serving
FROM (
    SELECT user_id, 'vectors' AS sink
    FROM (SELECT user_id, point_id FROM published UNION SELECT namespace, id FROM user_vectors)
    UNION ALL SELECT user_id, 'ledger' FROM ledger
    UNION ALL SELECT user_id, 'serving' FROM serving
    UNION ALL SELECT user_id, 'both' FROM published
)
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

PAIRS_BY_PUBLISHING_RUN = f"""
WITH before_first AS (
    SELECT user_id, item_id, listing_id FROM ledger
    UNION ALL SELECT user_id, item_id, NULL FROM serving
),
first_run AS ({_ITEM_RUN.format(done="before_first", seen=_BEFORE_FEBRUARY_PREDICATE)}),
before_second AS (FROM before_first UNION ALL SELECT user_id, item_id, listing_id FROM first_run),
second_run AS ({_ITEM_RUN.format(done="before_second", seen=_ANY_TIME_PREDICATE)})
SELECT * EXCLUDE embedding, 1 AS run_no FROM first_run
UNION ALL SELECT * EXCLUDE embedding, 2 FROM second_run
"""

# CTEs for run {n}: a full rescan of rows older than {time}, using the state left by run {before}.
_RUN_STATES_TEMPLATE = f"""
states_{{n}} AS MATERIALIZED (
    SELECT user_id, item_id, listing_id, CASE
        WHEN NOT in_catalog THEN 'no_catalog'
        WHEN v.id IS NULL THEN 'no_vector'
        WHEN coalesce(listing_id, '') = '' THEN 'no_listing'
        WHEN held OR row_number() OVER (
            PARTITION BY user_id, listing_id ORDER BY interaction_type, item_id
        ) > 1 THEN 'repeat'
        ELSE 'published' END AS state
    FROM (
        SELECT user_id, item_id, point_id, interaction_type, category_type,
               c.id IS NOT NULL AS in_catalog
        FROM ({INTERACTION_LOG})
        LEFT JOIN (FROM item_catalog WHERE coalesce(created_at < {{time}}, TRUE)) AS c
               ON c.id = item_id
        ANTI JOIN done_{{before}} USING (user_id, item_id)
        WHERE user_id <> '' AND item_id <> '' AND point_id IS NOT NULL AND received_at < {{time}}
        QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id
            ORDER BY interaction_type, point_id, category_type NULLS LAST
        ) = 1
    )
    LEFT JOIN (
        SELECT namespace, id, metadata.listing_id AS listing_id
        FROM item_vectors WHERE coalesce(metadata.created_at < {{time}}, TRUE)
    ) AS v ON namespace = category_type AND v.id = point_id
    LEFT JOIN (SELECT DISTINCT user_id, listing_id, TRUE AS held FROM done_{{before}})
        USING (user_id, listing_id)
),
done_{{n}} AS (
    FROM done_{{before}}
    UNION ALL SELECT * EXCLUDE state FROM states_{{n}} WHERE state = 'published'
),
changes_{{n}} AS (
    FROM changes_{{before}}
    UNION ALL SELECT {{n}}, user_id, item_id, earlier.state, later.state
    FROM states_{{n}} AS later LEFT JOIN states_{{before}} AS earlier USING (user_id, item_id)
    WHERE earlier.state IS DISTINCT FROM later.state
)"""
_RUN_CTES = ", ".join(
    _RUN_STATES_TEMPLATE.format(n=n + 1, before=n, time=f"TIMESTAMP '{cutoff}'")
    for n, cutoff in enumerate(("2025-02-15", "2025-02-22", "2025-02-28", "infinity"))
)

STATE_CHANGES_BY_RESCAN = f"""
WITH done_0 AS (
    SELECT user_id, item_id, listing_id FROM ledger
    UNION ALL SELECT user_id, item_id, NULL FROM serving
),
changes_0 AS (
    SELECT 0 AS run_no, user_id, item_id, '' AS previous_state, '' AS state FROM ledger LIMIT 0
),
states_0 AS (FROM changes_0), {_RUN_CTES}
FROM changes_4
"""

BACKLOG_AFTER_ITEM_RUN = f"""
SELECT 'interactions' AS feed, user_id, item_id AS source_id
FROM ({UNSERVED_PAIRS}) ANTI JOIN ({PUBLISHED_PAIRS}) USING (user_id, item_id)
UNION ALL SELECT 'search_queries', user_id, query_id FROM ({PENDING_SEARCH_QUERIES})
UNION ALL SELECT 'pin_queries', user_id, query_id FROM ({PENDING_PIN_QUERIES})
"""

ROWS_PER_SINK = f"""
FROM (
    SELECT 1 AS step_no, 'user_vectors' AS sink, count(*) AS n_rows FROM ({VECTOR_RECORDS})
    UNION ALL SELECT 2, 'ledger', count(*) FROM ({PUBLISHED_PAIRS})
    UNION ALL SELECT 3, 'serving', count(*) FROM ({PUBLISHED_PAIRS})
), ({RUN_SUMMARY})
"""

USER_REPORT_AFTER_REJECTIONS = f"""
WITH refused AS (
    SELECT user_id, count(*) AS n_refused
    FROM ({PUBLISHED_PAIRS})
    JOIN ({VECTOR_RECORDS}) AS v ON v.namespace = user_id AND v.id = point_id
    WHERE list_min(v.embedding) = 0 AND list_max(v.embedding) = 0 GROUP BY user_id
)
SELECT user_id, n_pending, n_fetched, n_inserted - coalesce(n_refused, 0) AS n_inserted
FROM ({USER_REPORT}) LEFT JOIN refused USING (user_id)
"""

_PUBLISHED_TEXTS_TEMPLATE = """
SELECT user_id, query_id, {point_id} AS point_id, text, embedding
FROM ({pending}) JOIN ({embeddings}) USING (text)
WHERE user_id <> '' AND n_words > 3
"""

PUBLISHED_SEARCH_TEXTS = _PUBLISHED_TEXTS_TEMPLATE.format(
    point_id=derived_id(
        "text", "user_id image_url text created_at received_at query_id item_id"
    ),
    pending=PENDING_SEARCH_QUERIES,
    embeddings=QUERY_TEXT_EMBEDDINGS,
)

PUBLISHED_PIN_TEXTS = _PUBLISHED_TEXTS_TEMPLATE.format(
    point_id=derived_id(
        "text", "user_id pin_id text created_at received_at query_id item_id"
    ),
    pending=PENDING_PIN_QUERIES,
    embeddings=QUERY_TEXT_EMBEDDINGS,
)

PUBLISHED_PHOTOS = f"""
WITH per_item AS (
    FROM ({IMAGE_DATASET}) ANTI JOIN ledger USING (user_id, listing_id)
    WHERE user_id <> '' AND item_id <> '' AND listing_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY listing_id, image_location
    ) = 1
)
SELECT user_id, item_id, point_id, listing_id, image_location, embedding
FROM per_item JOIN ({IMAGE_EMBEDDINGS}) ON url = image_location
QUALIFY row_number() OVER (PARTITION BY user_id, listing_id ORDER BY item_id) = 1
"""
