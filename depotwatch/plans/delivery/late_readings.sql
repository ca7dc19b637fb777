WITH so_far AS (
    SELECT *, max(event_time) FILTER (kind = 'temperature') OVER w AS temperature_max,
           max(event_time) FILTER (kind = 'humidity') OVER w AS humidity_max
    FROM located_messages
    WINDOW w AS (ORDER BY epoch_us(kafka_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT kind, kafka_partition, kafka_offset, gudang_id, reading, event_time,
       epoch_us(least(temperature_max, humidity_max)) - epoch_us(event_time) AS behind_micros
FROM so_far
WHERE temperature_max IS NOT NULL AND humidity_max IS NOT NULL AND behind_micros > 10000000
