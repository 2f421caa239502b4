SELECT genre, count(*) AS movie_count, avg(rating_score) AS mean_score, max(rating_score) AS best_score
FROM ${typed_deliveries}, unnest(string_split(genres, '/')) AS listed(genre)
WHERE rating_score > 0 AND genre <> ''
GROUP BY genre
