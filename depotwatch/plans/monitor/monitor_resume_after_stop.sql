SELECT kind AS feed, CASE WHEN event_time >= TIMESTAMP '2024-03-05 12:00:00' THEN 2 ELSE 1 END AS run_no, gudang_id,
       CASE kind WHEN 'temperature' THEN reading END AS suhu,
       CASE kind WHEN 'humidity' THEN reading END AS kelembaban, event_time
FROM messages WHERE high
UNION ALL
SELECT 'combined', CASE WHEN greatest(event_time, humidity_time) >= TIMESTAMP '2024-03-05 12:00:00' THEN 2 ELSE 1 END,
       gudang_id, suhu, kelembaban, event_time
FROM message_pairs
