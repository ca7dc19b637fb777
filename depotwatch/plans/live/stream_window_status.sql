WITH windows AS (
    SELECT gudang_id, time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
           max(reading) FILTER (kind = 'temperature') AS suhu, max(reading) FILTER (kind = 'humidity') AS kelembaban,
           count(*) AS readings
    FROM complete_messages GROUP BY ALL
)
SELECT windows.*, status FROM windows JOIN statuses ON hot = (suhu > 80) AND damp = (kelembaban > 70)
