SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INTEGER AS place,
       genre,
       count(*) AS movie_count,
       ((sum(nanos) // count(*) + 5000000) // 10000000) / 100 AS avg_score
FROM ${rated_movies}, unnest(string_split(genres, '/')) AS listed(genre)
WHERE genre <> ''
GROUP BY genre
QUALIFY place <= 10
