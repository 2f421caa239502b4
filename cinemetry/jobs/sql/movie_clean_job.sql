SELECT title,
       coalesce(year, 0) AS year,
       rating_score,
       coalesce(rating_count, 0) AS rating_count,
       coalesce(genres, '未知类型') AS genres,
       coalesce(countries, '未知地区') AS countries,
       coalesce(directors, '未知导演') AS directors
FROM ${typed_deliveries}
WHERE rating_score IS NOT NULL
