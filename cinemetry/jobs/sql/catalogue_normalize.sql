WITH trimmed AS (
    SELECT row_id, title, year, rating_score, rating_count,
           [[regexp_replace(p, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
               FOR p IN string_split(coalesce(l, ''), '/')]
            FOR l IN [genres, countries, directors]] AS pieces
    FROM movies
),
listed AS (
    SELECT *, [[p FOR p, i IN l IF p <> '' AND list_position(l, p) = i] FOR l IN pieces] AS lists FROM trimmed
)
SELECT row_id,
       nullif(regexp_replace(title, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS title,
       CASE WHEN year > 0 THEN year END AS year,
       CASE WHEN year > 0 THEN year // 10 * 10 END AS decade,
       CASE WHEN isfinite(rating_score) AND rating_score > 0 THEN rating_score END AS rating_score,
       CASE WHEN rating_count >= 0 THEN rating_count END AS rating_count,
       lists[1] AS genres, lists[2] AS countries, lists[3] AS directors
FROM listed
