WITH cells AS (
    SELECT unnest([files.file_name, '*']) AS file_name, field_no::INTEGER AS field_no, fields[field_no] AS cell
    FROM (SELECT DISTINCT file_name FROM movie_csv) AS files
    LEFT JOIN ${delivery_fields} USING (file_name), range(1, 8) AS positions(field_no)
)
SELECT file_name, field_no,
       ['title', 'year', 'rating_score', 'rating_count', 'genres', 'countries', 'directors'][field_no] AS column_name,
       CASE
           WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AND count(try_cast(cell AS INTEGER)) = count(cell)
               THEN 'int'
           WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AND count(try_cast(cell AS BIGINT)) = count(cell)
               THEN 'bigint'
           WHEN bool_and(regexp_full_match(cell, 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(cell) AS value_count
FROM cells
GROUP BY file_name, field_no
