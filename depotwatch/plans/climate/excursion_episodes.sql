WITH marked AS (
    SELECT *, lead(event_time) OVER w AS next_time,
           high <> lag(high) OVER w OR event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE AS opens
    FROM history_points WINDOW w AS (PARTITION BY kind, gudang_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY kind, gudang_id ORDER BY event_time) AS run FROM marked
)
SELECT kind, gudang_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS points,
       max(reading) AS peak,
       CASE WHEN max(next_time) > ended_at AND max(next_time) <= ended_at + INTERVAL 30 MINUTE
            THEN max(next_time) END AS recovered_at
FROM numbered WHERE high GROUP BY kind, gudang_id, run
