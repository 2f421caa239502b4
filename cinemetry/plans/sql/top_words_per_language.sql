WITH counts AS (
    SELECT coalesce(lang, 'unknown') AS lang, word, count(*) AS occurrences FROM ${document_words} GROUP BY ALL
)
SELECT lang,
       row_number() OVER (PARTITION BY lang ORDER BY occurrences DESC, word)::INTEGER AS place,
       word, occurrences,
       occurrences / sum(occurrences) OVER (PARTITION BY lang) AS share
FROM counts
QUALIFY place <= 20
