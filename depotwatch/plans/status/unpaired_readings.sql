SELECT kind, gudang_id, reading, event_time, high AS is_high,
       CASE WHEN gudang_id IS NULL THEN 'no_warehouse' WHEN event_time IS NULL THEN 'no_time'
            ELSE 'no_partner' END AS reason
FROM history r
WHERE NOT EXISTS (
    SELECT 1 FROM history o
    WHERE o.kind <> r.kind AND o.gudang_id = r.gudang_id
      AND o.event_time BETWEEN r.event_time - INTERVAL 10 SECOND AND r.event_time + INTERVAL 10 SECOND
)
