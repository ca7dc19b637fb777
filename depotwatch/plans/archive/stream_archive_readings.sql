SELECT kind, gudang_id, reading, kafka_timestamp, event_time FROM messages
