SELECT kind, kafka_partition, kafka_offset, gudang_id, reading, kafka_timestamp, event_time FROM messages
