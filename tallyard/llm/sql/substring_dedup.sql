-- Every window of 35 words is spelled out and counted.
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase
    FROM placed
), judged AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated FROM windows
), kept AS (
    SELECT row_no, place, word FROM judged
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
), rest AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN rest USING (row_no)
