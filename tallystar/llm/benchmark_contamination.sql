WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        regexp_replace(
            lower(text), '[\x{80}-\x{A9}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]', ' ', 'g'
        ),
        '[a-z0-9\x{80}-\x{10FFFF}]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION
        SELECT true, item_id, text FROM benchmark
    )
),
placed AS (
    SELECT is_item, id, len(words) AS size, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
),
equal_words AS (
    SELECT doc.id AS doc_id, item.id AS item_id, item.size AS item_size,
        least(doc.place, item.place) + least(doc.size - doc.place, item.size - item.place) AS abreast,
        lead(doc.place, 10) OVER (alignment ORDER BY doc.place) - doc.place + 1 AS span_of_eleven,
        count(*) OVER alignment AS equal
    FROM placed AS doc JOIN placed AS item USING (word)
    WHERE item.is_item AND NOT doc.is_item
    WINDOW alignment AS (PARTITION BY doc.id, item.id, doc.place - item.place)
),
leaks AS (
    SELECT DISTINCT doc_id, item_id FROM equal_words
    WHERE abreast >= 13 AND span_of_eleven <= 13 OR item_size >= 7 AND equal = item_size
)
SELECT documents.doc_id, count(leaks.doc_id) > 0 AS contaminated, count(leaks.doc_id) AS n_items,
    min(item_id) AS item_id
FROM documents LEFT JOIN leaks ON leaks.doc_id = documents.doc_id
GROUP BY documents.doc_id
