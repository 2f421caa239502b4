WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS MATERIALIZED (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN sha256(string_agg(word, ' ') OVER onward) END AS passage
    FROM placed
    WINDOW onward AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
matched AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS is_repeat
    FROM windows),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM matched),
totals AS (
    SELECT row_no, count_if(is_removed) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM judged GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0)::BIGINT AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
