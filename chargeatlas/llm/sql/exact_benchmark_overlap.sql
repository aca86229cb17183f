WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND words <> []),
runs AS (
    SELECT is_item, id, width, unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS start
    FROM (
        SELECT *, [
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ] AS phrases
        FROM texts, widths
        WHERE NOT is_item OR width = least(len(words), 10)
    )
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT
            doc.id, item.id::VARCHAR AS item_id,
            unnest(range(doc.start, doc.start + doc.width)) AS word
        FROM runs AS doc
        JOIN runs AS item ON item.phrase = doc.phrase AND item.is_item AND NOT doc.is_item
    )
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits USING (id)
WHERE NOT is_item
