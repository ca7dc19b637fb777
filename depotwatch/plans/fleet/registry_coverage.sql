WITH sites AS (
    SELECT gudang_id, count(*) FILTER (kind = 'temperature') AS temperature_rows,
           count(*) FILTER (kind = 'humidity') AS humidity_rows, bool_or(kind = 'listed') AS listed,
           translate(trim(gudang_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM (SELECT gudang_id, kind FROM history UNION ALL SELECT gudang_id, 'listed' FROM warehouses)
    WHERE gudang_id IS NOT NULL GROUP BY gudang_id
)
SELECT gudang_id, temperature_rows, humidity_rows,
       CASE WHEN NOT listed THEN 'unlisted' WHEN temperature_rows > 0 AND humidity_rows > 0 THEN 'complete'
            WHEN temperature_rows > 0 THEN 'temperature_only' WHEN humidity_rows > 0 THEN 'humidity_only'
            ELSE 'silent' END AS state,
       (SELECT min(o.gudang_id) FROM sites o WHERE o.listed AND NOT s.listed AND o.spelling = s.spelling) AS likely_id
FROM sites s
