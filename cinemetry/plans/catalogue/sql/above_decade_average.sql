WITH compared AS (
    SELECT *,
           sum(nanos) FILTER (year > 0) OVER same_decade AS total,
           count(*) FILTER (year > 0) OVER same_decade AS n
    FROM ${rated_movies}
    WINDOW same_decade AS (PARTITION BY floor(year / 10))
),
above AS (
    SELECT row_id, title, year,
           ((nanos + 5000000) // 10000000) / 100 AS rating_score,
           ((total // n + 5000000) // 10000000) / 100 AS decade_avg,
           (((nanos * n - total) // n + 5000000) // 10000000) / 100 AS diff
    FROM compared
    WHERE nanos * n > total
)
SELECT row_number() OVER (ORDER BY diff DESC, row_id)::INTEGER AS place, *
FROM above
QUALIFY place <= 15
