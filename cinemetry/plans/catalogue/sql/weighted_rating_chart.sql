WITH weighted AS (
    SELECT row_id, title, rating_score,
           greatest(coalesce(rating_count, 0), 0) AS votes,
           (votes * rating_score + 1000 * avg(rating_score) OVER ()) / (votes + 1000.0) AS weighted_score
    FROM ${rated_movies}
)
SELECT row_number() OVER (ORDER BY weighted_score DESC, row_id)::INTEGER AS place, *
FROM weighted
QUALIFY place <= 100
