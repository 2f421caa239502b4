WITH rated AS (
    SELECT *, round(rating_score * 1e9)::HUGEINT AS nanos, floor(year / 10)::BIGINT * 10 AS decade
    FROM ${typed_deliveries}
    WHERE rating_score > 0
),
genres AS (
    SELECT genre, count(*) AS n, sum(nanos) AS total, max(rating_score) AS best
    FROM rated, unnest(string_split(rated.genres, '/')) AS listed(genre)
    WHERE genre <> ''
    GROUP BY genre
),
decades AS (
    SELECT decade, count(*) AS n, sum(nanos) AS total FROM rated WHERE year > 0 GROUP BY decade
),
entries AS (
    SELECT 'genre_stats' AS report, genre AS label, n AS amount,
           ((total // n + 5000000) // 10000000) / 100 AS score, -n::DOUBLE AS sort_key, 10 AS places
    FROM genres
    UNION ALL
    SELECT 'top_rated', title, rating_count, rating_score, -rating_score, 15 FROM rated
    UNION ALL
    SELECT 'decade_trend', decade::VARCHAR, n, ((total // n + 5000000) // 10000000) / 100, decade, NULL FROM decades
    UNION ALL
    SELECT 'genre_best', genre, NULL, best, -best, 10 FROM genres
    UNION ALL
    SELECT 'above_decade', title, year, (((nanos * n - total) // n + 5000000) // 10000000) / 100 AS excess, -excess, 15
    FROM rated JOIN decades USING (decade)
    WHERE nanos * n > total
)
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY sort_key, label NULLS LAST, amount NULLS LAST)::INTEGER AS place,
       label, amount, score
FROM entries
QUALIFY places IS NULL OR place <= places
