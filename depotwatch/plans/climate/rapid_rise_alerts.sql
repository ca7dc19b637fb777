WITH curve AS (SELECT gudang_id, event_time, max(suhu) AS suhu FROM plausible_temperature GROUP BY ALL)
SELECT p.gudang_id, p.event_time, p.suhu, b.suhu AS base_suhu, b.event_time AS base_time, p.suhu - b.suhu AS rise
FROM curve p
JOIN curve b ON b.gudang_id = p.gudang_id
 AND b.event_time >= p.event_time - INTERVAL 5 MINUTE AND b.event_time < p.event_time
QUALIFY row_number() OVER (PARTITION BY p.gudang_id, p.event_time ORDER BY b.suhu, b.event_time DESC) = 1 AND rise >= 5
