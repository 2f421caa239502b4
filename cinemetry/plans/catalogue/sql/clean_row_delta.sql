SELECT count(*) AS rows_before,
       count(*) FILTER (kept) AS rows_after,
       rows_before - rows_after AS rows_removed,
       count(*) FILTER (kept AND year IS NULL) AS year_filled,
       count(*) FILTER (kept AND rating_count IS NULL) AS rating_count_filled,
       count(*) FILTER (kept AND genres IS NULL) AS genres_filled,
       count(*) FILTER (kept AND countries IS NULL) AS countries_filled,
       count(*) FILTER (kept AND directors IS NULL) AS directors_filled
FROM (SELECT *, NOT isnan(rating_score) AS kept FROM movies)
