WITH words AS (
    SELECT doc_id, w, lag(w) OVER in_text AS v, lag(w, 2) OVER in_text AS u, place
    FROM (
        SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place
        FROM (
            SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
            FROM documents
        )
    )
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
-- How often the n-grams that end in each word occur in the other documents.
counts AS (
    SELECT
        doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(w) OVER (PARTITION BY w) - count(w) OVER (PARTITION BY doc_id, w) AS c1,
        count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY doc_id, v, w) AS c2,
        count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY doc_id, u, v, w) AS c3
    FROM words
),
scores AS (
    SELECT
        doc_id, c1, c3,
        CASE
            WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
            WHEN c2 > 0 THEN c2 / lag(c1) OVER in_text * 0.4 ** (least(place, 3) - 2)
            WHEN c1 > 0 THEN c1 / c0 * 0.4 ** (least(place, 3) - 1)
            ELSE 0.4 ** least(place, 3) / (c0 + 1)
        END AS score
    FROM counts
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(score) AS n_words,
    count(*) FILTER (c1 = 0) AS n_unseen,
    count(*) FILTER (c3 > 0) AS n_full_order,
    coalesce(sum(log10(score)), 0) AS log10_score,
    10 ** -avg(log10(score)) AS perplexity
FROM documents
LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
