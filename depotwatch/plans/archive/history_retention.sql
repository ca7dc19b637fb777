WITH readings AS (
    SELECT DISTINCT gudang_id, event_time, reading, event_time < TIMESTAMP '2024-03-01' AS is_old
    FROM complete_history WHERE kind = 'temperature'
)
SELECT gudang_id, if(is_old, date_trunc('hour', event_time), event_time) AS period_start,
       if(is_old, 'hour', 'raw') AS grain, count(*) AS readings, count(*) FILTER (reading > 80) AS high_readings,
       min(reading) AS min_suhu, max(reading) AS max_suhu, sum(reading)::BIGINT AS sum_suhu
FROM readings GROUP BY ALL
