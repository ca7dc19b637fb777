WITH held AS (
    SELECT gudang_id, reading, event_time,
           least(lead(event_time) OVER (PARTITION BY gudang_id ORDER BY event_time),
                 event_time + INTERVAL 30 MINUTE) AS held_until
    FROM history_points WHERE kind = 'temperature'
),
pieces AS (
    SELECT *, epoch_us(least(held_until, event_day + 1)) - epoch_us(greatest(event_time, event_day)) AS span
    FROM (SELECT *, unnest([event_time::DATE, event_time::DATE + 1]) AS event_day FROM held)
)
SELECT gudang_id, event_day, sum(span) / 1e6 AS covered_seconds, sum(if(reading > 80, span, 0)) / 1e6 AS high_seconds,
       sum(if(reading > 80, (reading::HUGEINT - 80) * span, 0)) / 1e6 AS degree_seconds
FROM pieces WHERE span > 0 GROUP BY ALL
