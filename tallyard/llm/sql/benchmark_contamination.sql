-- The ten words from every place of a document are compared with every window of the benchmark.
WITH split AS (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT row_no, is_item, id, len(words) AS n,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), phrases AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM placed
), hits AS (
    SELECT d.row_no, i.id::VARCHAR AS item_id,
           unnest(range(d.place, d.place + least(i.n, 10))) AS place
    FROM phrases d JOIN phrases i ON d.word = i.word AND starts_with(d.phrase, i.phrase)
    WHERE NOT d.is_item AND i.is_item AND i.place <= greatest(i.n - 9, 1)
), totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       totals.row_no IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (row_no)
WHERE NOT is_item
