WITH listings AS (
    SELECT title, coalesce(year, 0) AS year, if(isnan(rating_score), NULL, rating_score) AS rating_score,
           rating_count, genres, countries, directors, false AS delivered, row_id AS position
    FROM movies
    UNION ALL
    SELECT title, coalesce(year, 0), rating_score, rating_count, genres, countries, directors, true, record_id
    FROM ${typed_deliveries}
)
SELECT * EXCLUDE (delivered, position),
       CASE WHEN NOT delivered THEN 'kept'
           WHEN bool_and(delivered) OVER film THEN 'inserted' ELSE 'replaced' END AS outcome
FROM listings
WHERE title IS NOT NULL
WINDOW film AS (PARTITION BY title, year)
QUALIFY row_number() OVER (film ORDER BY delivered DESC, position DESC) = 1
