SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, tag)::INTEGER AS place,
       tag,
       count(*) AS movie_count,
       avg(rating_score) AS mean_score,
       sum(rating_count)::BIGINT AS votes
FROM (UNPIVOT ${cleaned_movies} ON genres, countries, directors INTO NAME list_name VALUE entries),
     unnest(string_split(entries, '/')) AS pieces(tag)
WHERE isfinite(rating_score) AND rating_score > 0 AND tag <> ''
GROUP BY list_name, tag
QUALIFY place <= 10
