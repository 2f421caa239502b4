SELECT row_id, title, year, rating_count, count(*) OVER film AS listings
FROM (SELECT *, nullif(lower(trim(title, ' ')), '') AS name FROM movies)
WINDOW film AS (PARTITION BY name, coalesce(year, 0), if(name IS NULL, row_id, NULL))
QUALIFY row_number() OVER (film ORDER BY rating_count DESC NULLS LAST, row_id) = 1
