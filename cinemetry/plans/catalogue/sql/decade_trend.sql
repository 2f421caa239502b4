SELECT year // 10 * 10 AS decade,
       count(*) AS movie_count,
       ((sum(nanos) // count(*) + 5000000) // 10000000) / 100 AS avg_score
FROM ${rated_movies}
WHERE year > 0
GROUP BY decade
ORDER BY decade
