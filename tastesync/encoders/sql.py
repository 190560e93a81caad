"""DuckDB reference queries that the tests compare the embedding jobs against."""

TEXT_WORDS_EXPR = (
    r"regexp_extract_all(text, '[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')"
)

# The pattern matches the hex-encoded PPM header, because DuckDB cannot run a regex on bytes.
VALID_IMAGES = """
SELECT url, content, width, height, pixels
FROM (
    SELECT url, content,
           regexp_extract(hex(content), '^50360A((?:3[0-9])+)20((?:3[0-9])+)0A3235350A(.*)$',
                          ['w', 'h', 'pixels']) AS parts,
           TRY_CAST(decode(unhex(parts['w'])) AS INTEGER) AS width,
           TRY_CAST(decode(unhex(parts['h'])) AS INTEGER) AS height,
           parts['pixels'] AS pixels
    FROM image_files WHERE status = 200
)
WHERE width > 0 AND height > 0 AND length(pixels) = 6::HUGEINT * width * height
"""

# Reads tokens(source, token) and returns the mean token weights for each source.
MEAN_TOKEN_WEIGHTS = """
SELECT source, list(value ORDER BY i)::FLOAT[] AS embedding
FROM (
    SELECT source, i, sum(n * coalesce(weights[i]::DOUBLE, 0)) / sum(n) AS value
    FROM (SELECT source, token, count(*) AS n FROM tokens GROUP BY ALL)
    LEFT JOIN encoder_weights USING (token), range(1, 65) AS positions(i)
    GROUP BY ALL
)
GROUP BY source
"""

# Reads texts(text), whose values must be distinct.
TEXT_EMBEDDINGS = f"""
WITH split AS (SELECT text, {TEXT_WORDS_EXPR} AS words FROM texts),
tokens AS (
    SELECT text AS source, lower(unnest(if(len(words) = 0, [NULL], words[:77]))) AS token FROM split
)
SELECT source AS text, embedding FROM ({MEAN_TOKEN_WEIGHTS})
"""

QUERY_TEXT_EMBEDDINGS = f"""
WITH texts AS (
    SELECT text FROM search_queries WHERE text IS NOT NULL
    UNION SELECT text FROM pin_queries WHERE text IS NOT NULL
)
SELECT text, len({TEXT_WORDS_EXPR})::INTEGER AS n_words, embedding FROM ({TEXT_EMBEDDINGS})
"""

IMAGE_EMBEDDINGS = f"""
WITH images AS ({VALID_IMAGES}),
tokens AS (
    SELECT url AS source,
           concat_ws(' ', 'rgb', ('0x' || pixel[1:2])::INTEGER // 64,
                     ('0x' || pixel[3:4])::INTEGER // 64,
                     ('0x' || pixel[5:6])::INTEGER // 64) AS token
    FROM (SELECT url, unnest(regexp_extract_all(pixels, '......')) AS pixel FROM images)
)
SELECT url, width, height, embedding FROM images JOIN ({MEAN_TOKEN_WEIGHTS}) ON source = url
"""
