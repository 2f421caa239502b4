WITH coerced AS (
    SELECT record_id, fields[1] AS title,
           [CASE WHEN regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                      AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END FOR f IN fields] AS numbers
    FROM ${delivery_fields}
)
SELECT record_id, title,
       numbers[3] AS rating_score,
       coalesce(numbers[4], 0) AS rating_count,
       numbers[4] IS NULL AS count_was_missing
FROM coerced
WHERE numbers[3] > 0
