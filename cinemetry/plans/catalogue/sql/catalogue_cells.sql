-- One row per film and column, with the value as text.
SELECT column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM movies)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
