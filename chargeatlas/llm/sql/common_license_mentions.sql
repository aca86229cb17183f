WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT
        doc_id, place,
        CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER in_text = 'license' THEN word
            WHEN word = 'general' AND lead(word) OVER in_text = 'public'
                AND lead(word, 2) OVER in_text = 'license' THEN 'gpl'
        END AS label
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
    )
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(label) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts
LEFT JOIN places USING (doc_id)
GROUP BY ALL
