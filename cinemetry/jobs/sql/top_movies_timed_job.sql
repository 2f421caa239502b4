SELECT row_number() OVER (
           ORDER BY rating_score DESC, title NULLS LAST, year NULLS LAST, rating_count NULLS LAST, genres NULLS LAST
       )::INTEGER AS place,
       title, year, rating_score, rating_count, genres
FROM ${typed_deliveries}
WHERE rating_score > 0
QUALIFY place <= 15
