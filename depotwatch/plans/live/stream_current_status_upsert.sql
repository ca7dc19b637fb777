WITH latest AS (
    SELECT * FROM complete_messages WHERE event_time <= kafka_timestamp + INTERVAL 60 SECOND
    QUALIFY row_number() OVER (PARTITION BY kind, gudang_id ORDER BY event_time DESC, reading DESC) = 1
),
board AS (
    SELECT gudang_id,
           max(reading) FILTER (kind = 'temperature') AS suhu, max(event_time) FILTER (kind = 'temperature') AS suhu_time,
           max(reading) FILTER (kind = 'humidity') AS kelembaban,
           max(event_time) FILTER (kind = 'humidity') AS kelembaban_time
    FROM latest GROUP BY gudang_id
)
SELECT board.*, status
FROM board JOIN statuses ON hot = coalesce(suhu > 80, false) AND damp = coalesce(kelembaban > 70, false)
