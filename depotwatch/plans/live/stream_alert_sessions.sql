WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY gudang_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM located_messages WHERE high
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY gudang_id ORDER BY event_time) AS ticket FROM marked)
SELECT gudang_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) FILTER (kind = 'temperature') AS temperature_alerts, count(*) FILTER (kind = 'humidity') AS humidity_alerts
FROM numbered GROUP BY gudang_id, ticket
