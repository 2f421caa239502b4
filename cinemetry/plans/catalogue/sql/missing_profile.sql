SELECT column_name,
       count(*) AS total_rows,
       count(*) FILTER (cell IS NULL OR trim(cell, ' ') = '') AS missing_count,
       100 * missing_count / total_rows AS missing_percent
FROM ${catalogue_cells}
GROUP BY column_name
