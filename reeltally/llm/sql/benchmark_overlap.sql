WITH split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
),
words AS (SELECT side, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
ahead AS (
    SELECT side, id, place, list(word) OVER (
        PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM words
),
windows AS (
    SELECT id AS item_id, words FROM ahead WHERE side = 'item' AND (len(words) = 13 OR place = 0)
),
offered AS (
    SELECT id AS doc_id, place, words[1:n] AS words
    FROM ahead JOIN (SELECT DISTINCT len(words) AS n FROM windows) ON n <= len(words)
    WHERE side = 'document'
),
hits AS (
    SELECT doc_id, item_id, place + unnest(range(len(words))) AS place
    FROM offered JOIN windows USING (words)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN found ON id = found.doc_id
WHERE side = 'document'
