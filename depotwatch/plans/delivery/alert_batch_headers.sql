WITH batches AS (
    SELECT kind, title, time_bucket(pause, kafka_timestamp, TIMESTAMP '1970-01-01') + pause AS batch_time,
           count(*) AS alerts
    FROM messages
    JOIN (
        VALUES ('temperature', '[PERINGATAN SUHU TINGGI]', INTERVAL 5 SECOND),
               ('humidity', '[PERINGATAN KELEMBABAN TINGGI]', INTERVAL 6 SECOND)
    ) sensors(kind, title, pause) USING (kind)
    WHERE high GROUP BY ALL
)
SELECT kind, batch_time, row_number() OVER (PARTITION BY kind ORDER BY batch_time) AS batch_no, alerts,
       title || ' - ' || strftime(batch_time, '%Y-%m-%d %H:%M:%S') AS header
FROM batches
