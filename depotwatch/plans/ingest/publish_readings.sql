WITH records AS (
    SELECT DISTINCT record_id, kind, gudang_id, reading,
           replace(strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_text
    FROM reading_outbox
)
SELECT record_id, topic, json_object('gudang_id', gudang_id, field, reading, 'timestamp', time_text)::VARCHAR AS payload,
       gudang_id, reading, time_text
FROM records
JOIN (
    VALUES ('temperature', 'sensor-suhu-gudang', 'suhu'), ('humidity', 'sensor-kelembaban-gudang', 'kelembaban')
) sensors(kind, topic, field) USING (kind)
