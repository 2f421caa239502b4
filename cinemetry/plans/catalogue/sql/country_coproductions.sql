WITH credits AS (
    SELECT row_id, score, country, count(*) OVER (PARTITION BY country) AS films
    FROM ${tagged_movies}, unnest(country_list) AS listed(country)
)
SELECT a.country AS country_a, b.country AS country_b,
       count(*) AS movie_count,
       count(*) / (a.films + b.films - count(*)) AS overlap,
       avg(a.score) AS mean_score
FROM credits AS a JOIN credits AS b ON a.row_id = b.row_id AND a.country < b.country
GROUP BY a.country, b.country, a.films, b.films
