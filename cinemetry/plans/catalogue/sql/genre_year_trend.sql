WITH films AS (
    SELECT genre_list, year, score, count(*) OVER (PARTITION BY year) AS year_count
    FROM ${tagged_movies}
    WHERE score IS NOT NULL AND year > 0
)
SELECT genre, year,
       count(*) OVER same_year AS movie_count,
       count(*) OVER same_year / year_count AS year_share,
       avg(score) OVER (PARTITION BY genre ORDER BY year RANGE 4 PRECEDING) AS trailing_mean
FROM films, unnest(genre_list) AS listed(genre)
WINDOW same_year AS (PARTITION BY genre, year)
QUALIFY row_number() OVER same_year = 1
