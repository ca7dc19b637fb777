WITH RECURSIVE onsets AS (
    SELECT gudang_id, region_name, date_trunc('minute', event_time) AS onset_minute
    FROM history_points JOIN warehouses USING (gudang_id)
    WHERE kind = 'temperature' AND high
    QUALIFY coalesce(
        event_time > lag(event_time) OVER (PARTITION BY gudang_id ORDER BY event_time) + INTERVAL 30 MINUTE, true
    )
),
linked AS (
    SELECT a.gudang_id, b.gudang_id AS other
    FROM onsets a JOIN onsets b USING (region_name, onset_minute)
    WHERE a.gudang_id <> b.gudang_id GROUP BY ALL HAVING count(*) >= 3
),
connected AS (
    SELECT gudang_id, gudang_id AS member FROM linked
    UNION
    SELECT c.gudang_id, l.other FROM connected c JOIN linked l ON l.gudang_id = c.member
)
SELECT gudang_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked l WHERE l.gudang_id = c.gudang_id) AS links
FROM connected c GROUP BY gudang_id
