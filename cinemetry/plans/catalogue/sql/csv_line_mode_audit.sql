SELECT file_name,
       count(*) FILTER (lines > 0) AS record_count,
       sum(lines)::BIGINT AS line_count,
       count(*) FILTER (lines > 1) AS split_records
FROM (SELECT file_name, if(record_no = 0, 0, len(regexp_extract_all(record_text, '[^\r\n]+'))) AS lines FROM movie_csv)
GROUP BY file_name
