WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, n_words, place,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
                 unnest(words) AS word FROM texts)
), windows AS (
    SELECT id AS item_id, ahead AS phrase
    FROM placed WHERE is_item AND len(ahead) = least(n_words, 10)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM (SELECT id, place, size, ahead[:size] AS phrase
          FROM placed, (SELECT DISTINCT len(phrase) AS size FROM windows)
          WHERE NOT is_item AND size <= len(ahead))
    JOIN windows USING (phrase)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, len(words)
