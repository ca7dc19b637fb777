WITH marked AS (
    SELECT *, reading <> lag(reading) OVER w OR event_time > lag(event_time) OVER w + INTERVAL 60 MINUTE AS opens
    FROM history_points WINDOW w AS (PARTITION BY kind, gudang_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY kind, gudang_id ORDER BY event_time) AS run FROM marked
)
SELECT kind, gudang_id, min(event_time) AS started_at, max(event_time) AS ended_at, reading, count(*) AS points
FROM numbered
GROUP BY kind, gudang_id, run, reading
HAVING points >= 10 AND ended_at >= started_at + INTERVAL 3 HOUR
