SELECT kind AS feed, gudang_id, CASE kind WHEN 'temperature' THEN reading END AS suhu,
       CASE kind WHEN 'humidity' THEN reading END AS kelembaban, event_time
FROM messages WHERE high AND kafka_timestamp >= TIMESTAMP '2024-03-05 12:00:00'
UNION ALL
SELECT 'combined', gudang_id, suhu, kelembaban, event_time
FROM message_pairs WHERE least(t_arrival, h_arrival) >= TIMESTAMP '2024-03-05 12:00:00'
