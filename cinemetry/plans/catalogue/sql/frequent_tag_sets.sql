WITH RECURSIVE tags AS (
    SELECT row_id, unnest(['genre:' || g FOR g IN genre_list] || ['country:' || c FOR c IN country_list]) AS tag
    FROM ${tagged_movies}
),
subsets AS (
    SELECT row_id, tag AS tag_set, tag AS last_tag, 1 AS set_size FROM tags
    UNION ALL
    SELECT row_id, tag_set || '/' || tag, tag, set_size + 1 FROM subsets JOIN tags USING (row_id) WHERE tag > last_tag
)
SELECT tag_set, set_size, count(*) AS movie_count
FROM subsets
WHERE set_size > 1
GROUP BY tag_set, set_size
HAVING count(*) >= 2 AND count(*) * 500 >= (SELECT count(*) FROM movies)
