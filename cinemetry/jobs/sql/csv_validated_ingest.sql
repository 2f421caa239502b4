WITH checked AS (
    SELECT record_id,
           CASE WHEN NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN 'bad_quoting'
                WHEN len(fields) <> 7 THEN 'bad_field_count'
                WHEN fields[2] IS NOT NULL AND year IS NULL THEN 'bad_year'
                WHEN fields[3] IS NOT NULL AND rating_score IS NULL THEN 'bad_rating_score'
                WHEN fields[4] IS NOT NULL AND rating_count IS NULL THEN 'bad_rating_count'
                ELSE 'ok'
           END AS status
    FROM ${delivery_fields} JOIN ${typed_deliveries} USING (record_id)
)
SELECT checked.*, typed.* EXCLUDE (record_id)
FROM checked LEFT JOIN ${typed_deliveries} AS typed ON checked.record_id = typed.record_id AND status = 'ok'
