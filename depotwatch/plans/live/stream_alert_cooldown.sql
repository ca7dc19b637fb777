WITH RECURSIVE alerts AS (
    SELECT kind, gudang_id, event_time, max(reading) AS reading,
           row_number() OVER (PARTITION BY kind, gudang_id ORDER BY event_time) AS alert_no
    FROM complete_messages WHERE high GROUP BY kind, gudang_id, event_time
),
successors AS MATERIALIZED (
    SELECT a.kind, a.gudang_id, a.alert_no, b.alert_no AS next_no
    FROM alerts a
    ASOF JOIN alerts b ON a.kind = b.kind AND a.gudang_id = b.gudang_id AND a.event_time + INTERVAL 15 MINUTE <= b.event_time
),
notified AS (
    SELECT kind, gudang_id, alert_no, 0::BIGINT AS held_back FROM alerts WHERE alert_no = 1
    UNION ALL
    SELECT kind, gudang_id, next_no, next_no - alert_no - 1 FROM notified JOIN successors USING (kind, gudang_id, alert_no)
)
SELECT kind, gudang_id, event_time, reading, held_back FROM notified JOIN alerts USING (kind, gudang_id, alert_no)
