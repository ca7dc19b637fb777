WITH curve AS (
    SELECT gudang_id, event_time, max(reading) AS suhu FROM complete_messages WHERE kind = 'temperature' GROUP BY ALL
),
signals AS (
    SELECT gudang_id, event_time,
           CASE WHEN suhu > 80 AND lag(suhu) OVER w > 80 AND lag(suhu, 2) OVER w > 80 THEN 'raised'
                WHEN suhu <= 78 THEN 'cleared' END AS action, suhu
    FROM curve WINDOW w AS (PARTITION BY gudang_id ORDER BY event_time)
)
SELECT * FROM signals WHERE action IS NOT NULL
QUALIFY action <> lag(action, 1, 'cleared') OVER (PARTITION BY gudang_id ORDER BY event_time)
