WITH moments AS (
    SELECT gudang_id, event_time, bool_or(high) FILTER (kind = 'temperature') AS now_hot,
           bool_or(high) FILTER (kind = 'humidity') AS now_damp
    FROM history_points GROUP BY ALL
),
latest AS (
    SELECT gudang_id, event_time, coalesce(last_value(now_hot IGNORE NULLS) OVER w, false) AS hot,
           coalesce(last_value(now_damp IGNORE NULLS) OVER w, false) AS damp
    FROM moments WINDOW w AS (PARTITION BY gudang_id ORDER BY event_time)
),
changes AS (
    SELECT gudang_id, event_time AS valid_from, status FROM latest JOIN statuses USING (hot, damp)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY gudang_id ORDER BY event_time)
)
SELECT gudang_id, valid_from, lead(valid_from) OVER (PARTITION BY gudang_id ORDER BY valid_from) AS valid_to, status
FROM changes
