"""Simple DuckDB reference implementations of selected corpus queries."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key FROM lines
),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

TRIGRAM_BACKOFF_SCORES = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), {_WORD_PATTERN}) AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS w, generate_subscripts(parts, 1) AS place FROM split),
grams AS (
    SELECT *, lag(w) OVER doc AS v, lag(w, 2) OVER doc AS u
    FROM words WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY doc_id, w) AS c1,
        count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY doc_id, v, w) AS c2,
        count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY doc_id, u, v, w) AS c3
    FROM grams
),
scored AS (
    SELECT *, CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER doc
        WHEN c2 > 0 THEN c2 / lag(c1) OVER doc * pow(0.4, least(place, 3) - 2)
        WHEN c1 > 0 THEN c1 / c0 * pow(0.4, least(place, 3) - 1)
        ELSE pow(0.4, least(place, 3)) / (c0 + 1) END AS score
    FROM elsewhere WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (c1 = 0) AS n_unknown, count(*) FILTER (c3 > 0) AS n_full_order,
    coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

NEAREST_BY_SIGN_BITS = """
WITH codes AS (
    SELECT vec_id, [i FOR i IN range(1, len(embedding) + 1) IF embedding[i] > 0 AND NOT isnan(embedding[i])] AS ones
    FROM embeddings WHERE len(embedding) > 0
),
pairs AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbour_id,
        (len(q.ones) + len(r.ones) - 2 * len(list_intersect(q.ones, r.ones)))::INTEGER AS distance
    FROM codes q, codes r WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id)::INTEGER AS rank,
    neighbour_id, distance
FROM pairs QUALIFY rank <= 10
"""
