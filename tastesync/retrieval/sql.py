"""Brute-force DuckDB SQL versions of the exact searches, used as references in the job tests."""

from tastesync.insights.sql import TASTES

_NONZERO_ITEMS = """
SELECT namespace, id, embedding::DOUBLE[] AS vector, metadata.listing_id AS listing_id,
       metadata.created_at AS indexed_at
FROM item_vectors WHERE list_min(embedding) <> 0 OR list_max(embedding) <> 0
"""

NEW_LISTING_MATCHES = f"""
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY cosine DESC, namespace, id))::INTEGER
           AS match_rank,
       namespace, id AS point_id, cosine
FROM (
    SELECT *, list_cosine_similarity(taste, vector) AS cosine
    FROM ({TASTES}) AS t, ({_NONZERO_ITEMS}) AS i
    WHERE list_dot_product(taste, taste) > 0
      AND indexed_at >= (SELECT max(metadata.created_at) FROM item_vectors) - INTERVAL 24 HOUR
      AND NOT EXISTS (FROM user_vectors AS v WHERE v.namespace = t.user_id AND v.id = i.id)
)
QUALIFY match_rank <= 5
"""

RELISTED_PAIRS = f"""
WITH listed AS (FROM ({_NONZERO_ITEMS}) WHERE listing_id <> '')
SELECT namespace, a.id AS id_a, b.id AS id_b, list_cosine_similarity(a.vector, b.vector) AS cosine
FROM listed AS a JOIN listed AS b USING (namespace)
WHERE a.id < b.id AND a.listing_id <> b.listing_id AND cosine >= 0.97
"""
