"""Brute-force DuckDB reference queries that define the expected output of the exact text jobs."""

ARCHIVED_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
placed AS (
    SELECT *,
           if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS held_by
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(held_by = page_id, 'response', 'revisit') AS record_type,
       nullif(held_by, page_id) AS refers_to
FROM placed
"""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS} AS words FROM benchmark),
item_runs AS (
    SELECT item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM items WHERE len(words) > 0
),
doc_runs AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN generate_series(1, len(words) - size + 1)]) AS run
    FROM docs, (SELECT DISTINCT size FROM item_runs)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS word
          FROM doc_runs JOIN item_runs USING (size, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

QUALITY_VERDICTS = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, md5(text) AS content,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size,
           regexp_replace(lower(line), '\PL+', '', 'g') AS letters
    FROM (SELECT doc_id, source, content, unnest(string_split(body, chr(10))) AS line FROM docs)
),
judged AS (
    SELECT *, letters <> '' AND count(DISTINCT content) OVER same_line > 10
              AND content <> arg_min(content, doc_id) OVER same_line AS removed
    FROM lines WINDOW same_line AS (PARTITION BY source, letters)
),
by_lines AS (
    SELECT doc_id,
           count(*) FILTER (size > 0) - count(DISTINCT line) FILTER (size > 0) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           sum(if(removed, size, 0))::BIGINT AS n_removed_words
    FROM judged GROUP BY doc_id
),
repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(generate_series(1, len(words) - 7)) AS start,
                 unnest([array_to_string(words[i:i + 7], ' ')
                         FOR i IN generate_series(1, len(words) - 7)]) AS run
          FROM docs)
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
by_runs AS (
    SELECT doc_id, count(DISTINCT word) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND n_words - n_removed_words >= greatest(20, 0.3 * n_words) AS kept,
       n_removed_lines, n_removed_words
FROM docs JOIN by_lines USING (doc_id) LEFT JOIN by_runs USING (doc_id)
"""
