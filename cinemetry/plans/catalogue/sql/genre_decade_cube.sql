WITH films AS (
    SELECT genre_list, decade, score, greatest(coalesce(rating_count, 0), 0) AS film_votes
    FROM ${tagged_movies}
    WHERE score IS NOT NULL AND decade IS NOT NULL
)
SELECT if(decade IS NULL, 'genre', 'genre_decade') AS grain, genre, decade,
       count(*) AS movie_count, sum(film_votes)::BIGINT AS votes, avg(score) AS mean_score
FROM films, unnest(genre_list) AS listed(genre)
GROUP BY genre, ROLLUP (decade)
UNION ALL
SELECT if(decade IS NULL, 'all', 'decade'), NULL, decade, count(*), sum(film_votes)::BIGINT, avg(score)
FROM films
GROUP BY ROLLUP (decade)
HAVING count(*) > 0
