WITH expected AS (SELECT gudang_id, unnest(['temperature', 'humidity']) AS kind FROM warehouses),
heard AS (
    SELECT gudang_id, kind, max(kafka_timestamp) AS last_heard,
           epoch_us((SELECT max(kafka_timestamp) FROM messages)) - epoch_us(max(kafka_timestamp)) AS silence
    FROM expected LEFT JOIN messages USING (gudang_id, kind) GROUP BY gudang_id, kind
)
SELECT gudang_id, kind, last_heard, silence // 1000000 AS silent_seconds
FROM heard WHERE silence IS NULL OR silence > 3600000000
