WITH credits AS (
    SELECT * FROM ${tagged_movies}, unnest(director_list) AS listed(director)
),
candidates AS (
    SELECT DISTINCT film.row_id, other.row_id AS similar_row_id, other.score AS similar_score
    FROM credits AS film JOIN credits AS other USING (director)
    WHERE other.score IS NOT NULL
      AND list_has_any(film.genre_list, other.genre_list)
      AND film.title IS DISTINCT FROM other.title
)
SELECT row_id,
       row_number() OVER (PARTITION BY row_id ORDER BY similar_score DESC, similar_row_id)::INTEGER AS place,
       similar_row_id, similar_score
FROM candidates
QUALIFY place <= 3
