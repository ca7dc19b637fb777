WITH winners AS (
    SELECT kind, gudang_id, event_time, reading, high
    FROM complete_messages
    WHERE gudang_id <> ''
      AND CASE kind WHEN 'temperature' THEN reading BETWEEN -40 AND 125 ELSE reading BETWEEN 0 AND 100 END
    QUALIFY row_number() OVER (PARTITION BY kind, gudang_id, event_time ORDER BY kafka_timestamp DESC, reading DESC) = 1
),
confirmed AS (
    SELECT *, kind = 'temperature' AND high AND EXISTS (
        SELECT 1 FROM winners h
        WHERE h.kind = 'humidity' AND h.high AND h.gudang_id = t.gudang_id
          AND h.event_time BETWEEN t.event_time - INTERVAL 10 SECOND AND t.event_time + INTERVAL 10 SECOND
    ) AS critical
    FROM winners t
)
SELECT gudang_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings, count(*) FILTER (high) AS alerts,
       max(reading) FILTER (kind = 'temperature') AS peak_suhu, max(reading) FILTER (kind = 'humidity') AS peak_kelembaban,
       avg(reading) FILTER (kind = 'temperature') AS mean_suhu, avg(reading) FILTER (kind = 'humidity') AS mean_kelembaban,
       count(*) FILTER (critical) AS critical_readings
FROM confirmed
GROUP BY ALL
