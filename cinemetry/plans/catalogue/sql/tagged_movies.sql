-- Every film with its lists as arrays of trimmed, different entries, and its score and decade if it has them.
SELECT *,
       CASE WHEN isfinite(rating_score) AND rating_score > 0 THEN rating_score END AS score,
       CASE WHEN year > 0 THEN year // 10 * 10 END AS decade,
       list_distinct([trim(p, ' ')
           FOR p IN string_split(coalesce(genres, ''), '/') IF trim(p, ' ') <> '']) AS genre_list,
       list_distinct([trim(p, ' ')
           FOR p IN string_split(coalesce(countries, ''), '/') IF trim(p, ' ') <> '']) AS country_list,
       list_distinct([trim(p, ' ')
           FOR p IN string_split(coalesce(directors, ''), '/') IF trim(p, ' ') <> '']) AS director_list
FROM movies
