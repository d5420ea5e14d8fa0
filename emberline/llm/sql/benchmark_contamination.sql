-- Per document, the words inside benchmark windows and the items that these belong to.
WITH worded AS (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
texts AS MATERIALIZED (SELECT * FROM worded),
placed AS (
    SELECT row_no, is_item, id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following
    FROM placed),
windows AS (
    SELECT id AS item_id, len(following) AS width, array_to_string(following, ' ') AS phrase
    FROM ahead WHERE is_item AND (place = 1 OR len(following) = 10)),
hits AS (
    SELECT row_no, item_id, unnest(range(place, place + windows.width)) AS place
    FROM ahead
    JOIN (SELECT DISTINCT width FROM windows) AS widths ON widths.width <= len(following)
    JOIN windows ON phrase = array_to_string(following[1:widths.width], ' ')
    WHERE NOT is_item),
totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY row_no)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_no)
WHERE NOT is_item
