"""What the audits return, stated in DuckDB SQL. The tests compare the jobs with it."""

from tastesync.plans.sql import (
    FETCHED_PAIRS,
    INTERACTION_LOG,
    PUBLISHED_PAIRS,
    UNSERVED_PAIRS,
)

_PAIR_JOIN_CONDITION = "t.user_id = p.user_id AND t.item_id = p.item_id"

PAIR_OUTCOMES = f"""
WITH published AS ({PUBLISHED_PAIRS})
SELECT user_id, item_id,
       CASE WHEN n_points = 0 THEN 'no_point'
            WHEN NOT EXISTS (FROM item_catalog WHERE id = p.item_id) THEN 'not_in_catalog'
            WHEN EXISTS (FROM ledger AS t WHERE {_PAIR_JOIN_CONDITION}) THEN 'in_ledger'
            WHEN EXISTS (FROM serving AS t WHERE {_PAIR_JOIN_CONDITION}) THEN 'in_serving'
            WHEN f.embedding IS NULL THEN 'no_vector'
            WHEN coalesce(f.listing_id, '') = '' THEN 'no_listing'
            WHEN EXISTS (
                FROM ledger AS t WHERE t.user_id = p.user_id AND t.listing_id = f.listing_id
            ) THEN 'listing_in_ledger'
            WHEN EXISTS (FROM published AS t WHERE {_PAIR_JOIN_CONDITION}) THEN 'publish'
            ELSE 'listing_repeat' END AS outcome
FROM (
    SELECT user_id, item_id, count(point_id) AS n_points FROM ({INTERACTION_LOG})
    WHERE user_id <> '' AND item_id <> '' GROUP BY ALL
) AS p
LEFT JOIN ({FETCHED_PAIRS}) AS f USING (user_id, item_id)
"""

_KEY_QUALITY = """
SELECT '{table}' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeats,
       count(*) FILTER (({has_key}) IS NOT TRUE) AS n_missing_key,
       (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table} WHERE {has_key})) AS n_keys,
       (
           SELECT count(*) FROM (
               SELECT 1 FROM {table} WHERE {has_key}
               GROUP BY {key} HAVING count(DISTINCT {value}) > 1
           )
       ) AS n_conflicts
FROM {table}
"""
_PAIR_KEY_PARAMS = {
    "key": "user_id, item_id",
    "has_key": "user_id <> '' AND item_id <> ''",
}
_ID_KEY_PARAMS = {"key": "id", "has_key": "id <> ''"}

INPUT_QUALITY = "UNION ALL".join(
    [
        _KEY_QUALITY.format(table="click_out", value="point_id", **_PAIR_KEY_PARAMS),
        _KEY_QUALITY.format(table="saved", value="point_id", **_PAIR_KEY_PARAMS),
        _KEY_QUALITY.format(table="serving", value="point_id", **_PAIR_KEY_PARAMS),
        _KEY_QUALITY.format(
            table="image_rows", value="image_location", **_PAIR_KEY_PARAMS
        ),
        _KEY_QUALITY.format(
            table="item_catalog", value="category_type", **_ID_KEY_PARAMS
        ),
        _KEY_QUALITY.format(table="item_vectors", value="namespace", **_ID_KEY_PARAMS),
    ]
)

VECTOR_COVERAGE = """
WITH listings AS (
    SELECT DISTINCT category_type AS category, listing_id FROM item_catalog WHERE listing_id <> ''
),
vectors AS (SELECT namespace AS category, metadata.listing_id AS listing_id FROM item_vectors),
covered AS (FROM listings SEMI JOIN vectors USING (category, listing_id)),
unmatched AS (FROM vectors ANTI JOIN listings USING (category, listing_id))
SELECT *, n_covered / nullif(n_listings, 0) AS coverage
FROM (
    SELECT name AS category,
           (SELECT count(*) FROM listings WHERE category = name) AS n_listings,
           (SELECT count(*) FROM covered WHERE category = name) AS n_covered,
           (SELECT count(*) FROM vectors WHERE category = name) AS n_vectors,
           (SELECT count(*) FROM unmatched WHERE category = name) AS n_unmatched
    FROM (SELECT category_type AS name FROM item_catalog UNION SELECT namespace FROM item_vectors)
    WHERE name IS NOT NULL
)
"""

KEY_COLLISIONS = f"""
WITH pairs AS (
    SELECT user_id, item_id, user_id || item_id AS joined_key, bool_or(recorded) AS in_ledger
    FROM (
        SELECT user_id, item_id, FALSE AS recorded FROM ({INTERACTION_LOG})
        UNION ALL SELECT user_id, item_id, TRUE FROM ledger
    )
    WHERE user_id <> '' AND item_id <> '' GROUP BY ALL
)
SELECT a.user_id, a.item_id, joined_key, count(*) AS n_pairs, a.in_ledger,
       bool_or(b.in_ledger AND NOT a.in_ledger) AS hidden
FROM pairs AS a JOIN pairs AS b USING (joined_key)
GROUP BY ALL HAVING count(*) > 1
"""

MISSING_VECTORS = f"""
SELECT category_type, point_id, count(*) AS n_pairs, count(DISTINCT user_id) AS n_users,
       (SELECT min(namespace) FROM item_vectors WHERE id = point_id) AS found_in
FROM ({UNSERVED_PAIRS}) ANTI JOIN item_vectors ON namespace = category_type AND id = point_id
GROUP BY category_type, point_id
"""

_PAIR_TIMESTAMPS = f"""
SELECT min(received_at) AS arrived_at, min(l.created_at) AS recorded_at
FROM ({INTERACTION_LOG}) LEFT JOIN ledger AS l USING (user_id, item_id)
WHERE user_id <> '' AND item_id <> '' AND {{condition}}
GROUP BY user_id, item_id
"""

BACKLOG_BY_DAY = f"""
WITH times AS ({_PAIR_TIMESTAMPS.format(condition="point_id IS NOT NULL")})
SELECT event_day, count(*) FILTER (change > 0) AS n_arrived,
       count(*) FILTER (change < 0) AS n_published,
       (sum(sum(change)) OVER (ORDER BY event_day))::BIGINT AS n_waiting
FROM (
    SELECT arrived_at::DATE AS event_day, 1 AS change FROM times
    UNION ALL
    SELECT greatest(arrived_at, recorded_at)::DATE, -1 FROM times WHERE recorded_at IS NOT NULL
)
GROUP BY event_day
"""

SORTED_LAGS_BY_DAY = f"""
SELECT recorded_at::DATE AS publish_day,
       list_sort(list((epoch_us(recorded_at) - epoch_us(arrived_at)) / 1e6)) AS lags
FROM ({_PAIR_TIMESTAMPS.format(condition="TRUE")}) WHERE recorded_at >= arrived_at
GROUP BY ALL
"""

SINK_MISMATCHES = """
SELECT user_id, point_id, if(count(query_id) > 0, 'query', 'item') AS kind,
       count(*) FILTER (sink = 1) AS n_vectors, count(*) FILTER (sink = 2) AS n_ledger,
       count(*) FILTER (sink = 3) AS n_serving
FROM (
    SELECT namespace AS user_id, id AS point_id, metadata.query_id AS query_id, 1 AS sink
    FROM user_vectors
    UNION ALL SELECT user_id, id, query_id, 2 FROM ledger
    UNION ALL SELECT user_id, point_id, NULL, 3 FROM serving
)
WHERE user_id IS NOT NULL AND point_id IS NOT NULL
GROUP BY user_id, point_id
HAVING [n_vectors, n_ledger, n_serving] <> if(kind = 'item', [1, 1, 1], [1, 1, 0])
"""

COPY_STATES = f"""
SELECT namespace, id, u.metadata.item_id AS item_id,
       CASE WHEN NOT EXISTS (FROM item_vectors AS s WHERE s.id = u.id) THEN 'orphan'
            WHEN EXISTS (FROM item_vectors AS s WHERE s.id = u.id AND s.embedding = u.embedding)
            THEN 'current'
            WHEN EXISTS (
                FROM item_vectors AS s
                WHERE s.id = u.id AND nullif(s.metadata.listing_id, '') = u.metadata.listing_id
            ) THEN 'stale'
            ELSE 'mismatched' END AS copy_state,
       EXISTS (
           FROM ({INTERACTION_LOG}) AS l
           WHERE l.user_id = u.namespace AND l.item_id = u.metadata.item_id AND l.point_id = u.id
       ) AS stamp_confirmed
FROM user_vectors AS u WHERE u.metadata.item_id <> ''
"""
