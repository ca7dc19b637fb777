SELECT kind, gudang_id, event_time::DATE AS event_day, count(*) AS readings, count(*) FILTER (high) AS high_readings,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading
FROM (
    SELECT kind, gudang_id, event_time, reading, high FROM complete_history
    UNION ALL
    SELECT kind, gudang_id, event_time, reading, high
    FROM complete_messages
    LEFT JOIN (SELECT kind, max(kafka_timestamp) AS archived_until FROM history GROUP BY kind) USING (kind)
    WHERE archived_until IS NULL OR kafka_timestamp > archived_until
)
GROUP BY ALL
