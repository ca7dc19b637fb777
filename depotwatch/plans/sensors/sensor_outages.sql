WITH outages AS (
    SELECT kind, gudang_id, event_time AS silent_from,
           lead(event_time) OVER (PARTITION BY kind, gudang_id ORDER BY event_time) AS silent_until
    FROM history_points
    QUALIFY silent_until > silent_from + INTERVAL 60 MINUTE
)
SELECT *, (
    SELECT count(*) FROM history_points p
    WHERE p.gudang_id = o.gudang_id AND p.kind <> o.kind
      AND p.event_time > silent_from + INTERVAL 60 SECOND AND p.event_time < silent_until - INTERVAL 60 SECOND
) AS other_readings
FROM outages o
