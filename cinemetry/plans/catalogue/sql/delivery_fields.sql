-- The data records, each with a list of its unquoted fields; empty ones are null.
SELECT *,
       [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END, '')
        FOR f IN regexp_extract_all(record_text || ',', '(?:"(?:[^"]|"")*"|[^,]*),')] AS fields
FROM movie_csv
WHERE record_no <> 0
