SELECT DISTINCT t_partition AS kafka_partition, t_offset AS kafka_offset, gudang_id, suhu, event_time,
       json_object(
           'gudang_id', gudang_id,
           'suhu', suhu,
           'timestamp', replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
           'status', status
       )::VARCHAR AS payload
FROM message_pairs WHERE hot AND damp
