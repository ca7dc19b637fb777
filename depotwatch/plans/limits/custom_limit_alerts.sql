SELECT r.kind, r.gudang_id, event_time, reading, coalesce(c.upper_limit, default_limit) AS upper_limit, change_id
FROM history r
ASOF LEFT JOIN winning_changes c ON r.kind = c.kind AND r.gudang_id = c.gudang_id AND r.event_time >= c.valid_from
WHERE reading > coalesce(c.upper_limit, default_limit)
