SELECT kind, kafka_partition, kafka_offset, kafka_timestamp,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN coalesce(gudang_id, '') = '' THEN 'no_warehouse'
            WHEN reading IS NULL THEN 'bad_reading'
            WHEN kind = 'temperature' AND reading NOT BETWEEN -40 AND 125 THEN 'out_of_range'
            WHEN kind = 'humidity' AND reading NOT BETWEEN 0 AND 100 THEN 'out_of_range'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason,
       coalesce(octet_length(payload), 0)::INTEGER AS payload_bytes
FROM messages WHERE reason IS NOT NULL
