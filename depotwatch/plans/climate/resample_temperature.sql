WITH curve AS (
    SELECT gudang_id, event_time, max(suhu) AS level, lead(event_time) OVER w AS next_time,
           lead(max(suhu)) OVER w AS next_level, time_bucket(INTERVAL 10 MINUTE, event_time) AS grid_start
    FROM plausible_temperature GROUP BY gudang_id, event_time
    WINDOW w AS (PARTITION BY gudang_id ORDER BY event_time)
)
SELECT gudang_id, event_time AS grid_time, level::DOUBLE AS suhu, false AS interpolated
FROM curve WHERE event_time = grid_start
UNION ALL
SELECT gudang_id, grid_time,
       level + (next_level - level)
           * ((epoch_us(grid_time) - epoch_us(event_time)) / (epoch_us(next_time) - epoch_us(event_time))),
       true
FROM (
    SELECT *, unnest(range(grid_start, next_time, INTERVAL 10 MINUTE)) AS grid_time
    FROM curve WHERE next_time <= event_time + INTERVAL 60 MINUTE
)
WHERE grid_time > event_time
