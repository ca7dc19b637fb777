WITH judged AS (
    SELECT m.kind, kafka_partition, kafka_offset, m.gudang_id, event_time, reading,
           coalesce(c.upper_limit, default_limit) AS upper_limit, change_id
    FROM messages m
    LEFT JOIN limit_changes c ON m.kind = c.kind AND m.gudang_id = c.gudang_id
     AND epoch_us(recorded_at) <= epoch_us(kafka_timestamp) AND epoch_us(valid_from) <= epoch_us(event_time)
    QUALIFY row_number() OVER (
        PARTITION BY m.kind, kafka_partition, kafka_offset ORDER BY valid_from DESC, recorded_at DESC, change_id DESC
    ) = 1
)
SELECT * FROM judged WHERE reading > upper_limit
