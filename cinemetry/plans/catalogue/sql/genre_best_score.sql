SELECT row_number() OVER (ORDER BY max(rating_score) DESC, genre)::INTEGER AS place,
       genre,
       max(rating_score) AS rating_score
FROM ${rated_movies}, unnest(string_split(genres, '/')) AS listed(genre)
WHERE genre <> ''
GROUP BY genre
QUALIFY place <= 10
