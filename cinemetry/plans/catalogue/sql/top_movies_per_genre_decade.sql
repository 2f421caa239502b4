SELECT genre, decade,
       row_number() OVER (PARTITION BY genre, decade ORDER BY score DESC, row_id)::INTEGER AS place,
       row_id, title, rating_score
FROM ${tagged_movies}, unnest(genre_list) AS listed(genre)
WHERE score IS NOT NULL AND decade IS NOT NULL
QUALIFY place <= 3
