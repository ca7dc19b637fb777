SELECT kafka_partition, kafka_offset, gudang_id, reading AS kelembaban, kafka_timestamp, event_time
FROM messages WHERE kind = 'humidity' AND high
