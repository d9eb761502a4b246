"""DuckDB reference queries that compute the expected results of selected jobs for testing."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER by_preference AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER by_preference = 1 AS kept,
    sha256(content) AS text_sha256
FROM texts
WINDOW by_preference AS (PARTITION BY content ORDER BY size DESC, doc_id)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n - 5, 0)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), overlapping AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM overlapping JOIN sizes one ON a = one.doc_id JOIN sizes other ON b = other.doc_id
    WHERE 100 * common >= 80 * (one.size + other.size - common)
), reachable AS (
    SELECT a, b FROM links
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON reachable.b = links.a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    coalesce((SELECT min(b) FROM reachable WHERE a = doc_id), doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id)
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM words
), repeats AS (
    SELECT *, place + 50 <= n AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BASE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS second, unnest(words[3:]) AS third,
        unnest(range(len(words))) AS place
    FROM texts
), places AS (
    SELECT *, CASE WHEN [word, second] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, second, third] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, second, third] = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM words
)
SELECT doc_id, count(word) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""
