SELECT row_id, genre,
       rank() OVER (PARTITION BY genre ORDER BY score DESC) AS genre_rank,
       (rank() OVER (PARTITION BY genre ORDER BY score) - 1) / count(*) OVER (PARTITION BY genre) AS share_below,
       avg(score) OVER (PARTITION BY genre) AS genre_mean
FROM ${tagged_movies}, unnest(genre_list) AS listed(genre)
WHERE score IS NOT NULL
