WITH so_far AS (
    SELECT kind, high, event_time, max(event_time) FILTER (kind = 'temperature') OVER w AS temperature_max,
           max(event_time) FILTER (kind = 'humidity') OVER w AS humidity_max
    FROM located_messages
    WINDOW w AS (ORDER BY epoch_us(kafka_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
candidates AS (
    SELECT kind, unnest([0, 5, 10, 30, 60, 600, 3600]) AS delay_seconds
    FROM (VALUES ('temperature'), ('humidity')) kinds(kind)
),
tried AS (
    SELECT *, event_time + to_seconds(delay_seconds) < temperature_max
              AND event_time + to_seconds(delay_seconds) < humidity_max AS is_late
    FROM candidates LEFT JOIN so_far USING (kind)
)
SELECT kind, delay_seconds, count(event_time) AS messages, count(*) FILTER (is_late) AS late,
       count(*) FILTER (is_late AND high) AS late_high
FROM tried GROUP BY ALL
