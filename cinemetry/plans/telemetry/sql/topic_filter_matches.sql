WITH filters AS (
    SELECT filter_id, string_split(topic_filter, '/') AS wanted,
           topic_filter <> '' AND list_bool_and([
               level = '+' OR (level = '#' AND i = len(wanted)) OR NOT regexp_matches(level, '[+#]')
               FOR level, i IN wanted
           ]) AS is_valid
    FROM topic_filters
),
topics AS (
    SELECT topic, string_split(topic, '/') AS levels, count(*) AS messages FROM sensor_messages GROUP BY topic
),
matches AS (
    SELECT filter_id, messages
    FROM filters, topics
    WHERE is_valid
      AND NOT (wanted[1] IN ('+', '#') AND starts_with(topic, '$'))
      AND if(wanted[-1] = '#', len(levels) >= len(wanted) - 1, len(levels) = len(wanted))
      AND list_bool_and([level IN ('+', '#') OR level = levels[i] FOR level, i IN wanted])
)
SELECT filter_id, is_valid, coalesce(sum(messages), 0)::BIGINT AS message_count, count(messages) AS topic_count
FROM filters LEFT JOIN matches USING (filter_id)
GROUP BY filter_id, is_valid
