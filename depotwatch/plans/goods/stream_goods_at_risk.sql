SELECT kafka_partition, kafka_offset, m.gudang_id, reading AS suhu, event_time, region_name, count(lot_id) AS lots,
       coalesce(sum(s.units), 0)::BIGINT AS units,
       coalesce(sum(s.units) FILTER (s.goods_class = 'medicine'), 0)::BIGINT AS medicine_units
FROM messages m
LEFT JOIN warehouses w ON w.gudang_id = m.gudang_id
LEFT JOIN stays s ON s.gudang_id = m.gudang_id AND event_time >= stored_from AND event_time < stored_until
WHERE kind = 'temperature' AND high
GROUP BY ALL
