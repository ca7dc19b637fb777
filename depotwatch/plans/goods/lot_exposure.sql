SELECT lot_id,
       count(*) FILTER (kind = 'temperature') AS suhu_count,
       count(*) FILTER (kind = 'temperature' AND high) AS suhu_alerts,
       max(reading) FILTER (kind = 'temperature') AS peak_suhu,
       count(*) FILTER (kind = 'humidity') AS kelembaban_count,
       count(*) FILTER (kind = 'humidity' AND high) AS kelembaban_alerts,
       max(reading) FILTER (kind = 'humidity') AS peak_kelembaban
FROM stays s
LEFT JOIN complete_history r ON r.gudang_id = s.gudang_id AND event_time >= stored_from AND event_time < stored_until
GROUP BY lot_id
