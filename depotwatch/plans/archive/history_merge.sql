SELECT kind, gudang_id, event_time, reading, kafka_timestamp, bool_and(from_topic) OVER versions AS is_new
FROM (
    SELECT kind, gudang_id, event_time, reading, kafka_timestamp, false AS from_topic FROM complete_history
    UNION ALL
    SELECT kind, gudang_id, event_time, reading, kafka_timestamp, true FROM complete_messages
)
WINDOW versions AS (PARTITION BY kind, gudang_id, event_time)
QUALIFY row_number() OVER (versions ORDER BY kafka_timestamp DESC, reading DESC) = 1
