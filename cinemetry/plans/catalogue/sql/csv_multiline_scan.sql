SELECT * EXCLUDE (record_id)
FROM ${typed_deliveries}
WHERE record_id IN (SELECT record_id FROM movie_csv WHERE record_text <> '')
