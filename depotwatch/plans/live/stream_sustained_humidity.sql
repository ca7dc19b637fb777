SELECT gudang_id, window_start, count(*) AS readings, count(*) FILTER (high) AS high_readings,
       avg(reading) AS mean_kelembaban
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM complete_messages WHERE kind = 'humidity'
)
GROUP BY ALL HAVING readings >= 3 AND 2 * high_readings > readings
