WITH credits AS (
    SELECT * FROM ${tagged_movies}, unnest(director_list) AS listed(director)
),
main_genres AS (
    SELECT director, genre AS main_genre
    FROM credits, unnest(genre_list) AS listed(genre)
    GROUP BY director, genre
    QUALIFY row_number() OVER (PARTITION BY director ORDER BY count(*) DESC, genre) = 1
)
SELECT director,
       count(*) AS movie_count,
       min(year) FILTER (year > 0) AS first_year,
       max(year) FILTER (year > 0) AS last_year,
       avg(score) AS mean_score,
       first(row_id ORDER BY score DESC, row_id) FILTER (score IS NOT NULL) AS best_row_id,
       main_genre
FROM credits LEFT JOIN main_genres USING (director)
GROUP BY director, main_genre
