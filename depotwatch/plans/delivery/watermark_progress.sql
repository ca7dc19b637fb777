WITH so_far AS (
    SELECT DISTINCT date_trunc('minute', kafka_timestamp) AS minute_start,
           max(event_time) FILTER (kind = 'temperature') OVER w AS temperature_max,
           max(event_time) FILTER (kind = 'humidity') OVER w AS humidity_max
    FROM located_messages
    WINDOW w AS (ORDER BY date_trunc('minute', kafka_timestamp))
)
SELECT *,
       CASE WHEN temperature_max IS NOT NULL AND humidity_max IS NOT NULL
            THEN least(temperature_max, humidity_max) - INTERVAL 10 SECOND END AS watermark,
       CASE WHEN temperature_max IS NULL OR temperature_max < humidity_max THEN 'temperature'
            WHEN humidity_max IS NULL OR humidity_max < temperature_max THEN 'humidity'
            ELSE 'none' END AS slower
FROM so_far
