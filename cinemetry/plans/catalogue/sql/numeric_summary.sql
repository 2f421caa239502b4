SELECT min(year) AS year_min, max(year) AS year_max, avg(year) AS year_avg,
       min(rating_score) AS score_min, max(rating_score) AS score_max, avg(rating_score) AS score_avg,
       min(rating_count) AS count_min, max(rating_count) AS count_max, avg(rating_count) AS count_avg
FROM ${cleaned_movies}
