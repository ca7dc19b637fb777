SELECT kind, kafka_partition, lag(kafka_offset) OVER w + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       kafka_offset - lag(kafka_offset) OVER w - 1 AS missing,
       lag(kafka_timestamp) OVER w AS time_before, kafka_timestamp AS time_after
FROM raw_messages
WINDOW w AS (PARTITION BY kind, kafka_partition ORDER BY kafka_offset)
QUALIFY missing > 0
