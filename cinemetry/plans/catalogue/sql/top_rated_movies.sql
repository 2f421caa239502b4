SELECT row_number() OVER (ORDER BY rating_score DESC, row_id)::INTEGER AS place,
       row_id, title, year, rating_score, rating_count, genres
FROM ${rated_movies}
QUALIFY place <= 15
