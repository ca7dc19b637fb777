SELECT kafka_partition, kafka_offset, gudang_id, reading AS suhu, kafka_timestamp, event_time
FROM messages WHERE kind = 'temperature' AND high
