WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), numbered AS (
    SELECT is_item, id, text_no, len(words) AS size, unnest(words) AS word,
        generate_subscripts(words, 1) AS first
    FROM (SELECT *, row_number() OVER () AS text_no FROM split)
), ahead AS (
    SELECT is_item, id, size, first, list(word) OVER (
        PARTITION BY text_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, len(words) AS width, words AS run
    FROM ahead
    WHERE is_item AND len(words) = least(size, 10)
), runs AS (
    SELECT id, first, words[1:width] AS run
    FROM ahead, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item AND width <= len(words)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + width)) AS word FROM runs JOIN windows USING (run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
