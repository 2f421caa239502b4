WITH RECURSIVE links AS (
    SELECT DISTINCT one, other
    FROM ${tagged_movies}, unnest(director_list) AS a(one), unnest(director_list) AS b(other)
),
reached AS (
    SELECT one AS director, min(other) AS origin FROM links GROUP BY one
    UNION
    SELECT other, origin FROM reached JOIN links ON one = director WHERE origin < other
)
SELECT director, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY director
