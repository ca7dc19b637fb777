WITH RECURSIVE exposed AS (
    SELECT lot_id, min(event_time) AS exposed_at
    FROM stays s
    JOIN history_pairs p ON p.gudang_id = s.gudang_id AND event_time >= stored_from AND event_time < stored_until
    WHERE hot AND damp GROUP BY lot_id
),
traced AS (
    SELECT lot_id, lot_id AS source_lot_id, 0 AS hops, exposed_at FROM exposed
    UNION ALL
    SELECT child.lot_id, source_lot_id, hops + 1, exposed_at
    FROM traced JOIN stays child ON child.parent_lot_id = traced.lot_id
    WHERE child.lot_id NOT IN (SELECT lot_id FROM exposed)
)
SELECT * FROM traced
