-- DuckDB's levenshtein counts bytes, so it only narrows the search; code points decide.
WITH titles AS (
    SELECT year, lower(trim(movies.title, ' ')) AS name, count(*) AS listings
    FROM movies
    WHERE year > 0 AND length(name) >= 8
    GROUP BY year, name
)
SELECT year, a.name AS title_a, b.name AS title_b, a.listings AS listings_a, b.listings AS listings_b
FROM titles AS a JOIN titles AS b USING (year)
WHERE a.name < b.name
  AND CASE WHEN abs(length(a.name) - length(b.name)) > 1 THEN false
           WHEN levenshtein(a.name, b.name) > 4 THEN false
           ELSE list_bool_or([
               left(a.name, i - 1) = left(b.name, i - 1)
               AND (substr(a.name, i + 1) IN (substr(b.name, i + 1), substr(b.name, i))
                    OR substr(a.name, i) = substr(b.name, i + 1))
               FOR i IN range(1, length(a.name) + 2)
           ])
      END
