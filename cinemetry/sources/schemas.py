"""Explicit schemas for the input datasets. Regular runs do not use schema inference."""

# The fields of a catalogue CSV file, in file order.
CATALOGUE_FIELDS = {
    "title": "string",
    "year": "int",
    "rating_score": "double",
    "rating_count": "bigint",
    "genres": "string",
    "countries": "string",
    "directors": "string",
}

SCHEMAS = {
    "movies": "row_id bigint, "
    + ", ".join(f"{name} {dtype}" for name, dtype in CATALOGUE_FIELDS.items()),
    "movie_csv": "record_id bigint, file_name string, record_no bigint, record_text string",
    "text_lines": "line_id bigint, line_text string",
    "documents": "doc_id bigint, text string, lang string",
    "sensor_messages": "message_id bigint, topic string, payload binary, qos int, received_at timestamp_ntz",
    "sensor_readings": (
        "reading_id bigint, device_id string, seq bigint, temperature double, humidity double, "
        "voltage double, measured_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "devices": "device_id string, site string, interval_s double, qos int",
    "topic_filters": "filter_id bigint, topic_filter string",
    "api_requests": (
        "request_id bigint, requested_at timestamp_ntz, endpoint string, client_addr string, "
        "served_by string, error_text string"
    ),
}
