"""DuckDB statements for the text queries that can be fully expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

LANGUAGE_MODEL_SCORES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS w3 FROM texts
), grams AS (
    SELECT *, lag(w3, 2) OVER onwards AS w1, lag(w3) OVER onwards AS w2
    FROM words
    WINDOW onwards AS (PARTITION BY doc ORDER BY place)
), counts AS (
    SELECT doc, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc) AS total,
           count(w3) OVER (PARTITION BY w3) - count(w3) OVER (PARTITION BY w3, doc) AS c1,
           count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, doc) AS c2,
           count(w1) OVER (PARTITION BY w1, w2, w3)
               - count(w1) OVER (PARTITION BY w1, w2, w3, doc) AS c3
    FROM grams
), scores AS (
    SELECT doc, c1, c3, log10(CASE
               WHEN c3 > 0 THEN c3 / lag(c2) OVER along
               WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER along
               ELSE pow(0.4, least(place, 3) - 1) * greatest(c1, 1) / greatest(total, 1)
           END) AS score
    FROM counts
    WINDOW along AS (PARTITION BY doc ORDER BY place)
)
SELECT doc_id,
       count(score) AS n_words,
       count(*) FILTER (c1 = 0) AS n_unknown,
       count(*) FILTER (c3 > 0) AS n_full_matches,
       coalesce(sum(score), 0) AS log10_score,
       pow(10, -avg(score)) AS perplexity
FROM texts LEFT JOIN scores USING (doc)
GROUP BY doc, doc_id
"""
