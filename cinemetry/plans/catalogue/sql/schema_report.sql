SELECT column_name,
       ordinal_position::INTEGER AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       count(*) AS total_rows,
       count(*) - count(cell) AS null_count
FROM information_schema.columns JOIN ${catalogue_cells} USING (column_name)
WHERE table_name = 'movies'
GROUP BY ALL
