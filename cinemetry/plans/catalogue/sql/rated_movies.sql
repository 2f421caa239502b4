-- The rated films, with their score in whole billionths for exact arithmetic.
SELECT *, round(rating_score * 1e9)::HUGEINT AS nanos
FROM movies
WHERE isfinite(rating_score) AND rating_score > 0
