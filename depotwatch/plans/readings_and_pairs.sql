-- Decoded messages, archived readings and their pairs. All times are UTC, without a zone.
WITH raw_messages AS (
    SELECT kind, field, default_limit, kafka_partition, kafka_offset, payload,
           make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp,
           CASE WHEN encode(decode(payload, 'ignore')) = payload
                 AND json_type(try_cast(decode(payload, 'ignore') AS JSON)) = 'OBJECT'
                THEN decode(payload, 'ignore') END AS body
    FROM (
        SELECT 'temperature' AS kind, 'suhu' AS field, 80 AS default_limit, * FROM temperature_topic
        UNION ALL BY NAME
        SELECT 'humidity' AS kind, 'kelembaban' AS field, 70 AS default_limit, * FROM humidity_topic
    )
),
messages AS (
    SELECT *, coalesce(reading > default_limit, false) AS high
    FROM (
        SELECT *,
               body ->> 'gudang_id' AS gudang_id,
               CASE WHEN json_type(body -> field) IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(body ->> field AS INTEGER) END AS reading,
               CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                    THEN try_cast(stamp AS TIMESTAMP)
                    WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                    THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ))) END AS event_time
        FROM (SELECT *, body ->> 'timestamp' AS stamp FROM raw_messages)
    )
),
located_messages AS (SELECT * FROM messages WHERE gudang_id IS NOT NULL AND event_time IS NOT NULL),
complete_messages AS (SELECT * FROM located_messages WHERE reading IS NOT NULL),
history AS (
    SELECT kind, gudang_id, reading, default_limit, coalesce(reading > default_limit, false) AS high,
           make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp,
           make_timestamp(epoch_us(event_time)) AS event_time
    FROM (
        SELECT 'temperature' AS kind, suhu AS reading, 80 AS default_limit, * FROM temperature_history
        UNION ALL BY NAME
        SELECT 'humidity' AS kind, kelembaban AS reading, 70 AS default_limit, * FROM humidity_history
    )
),
complete_history AS (
    SELECT * FROM history WHERE gudang_id IS NOT NULL AND reading IS NOT NULL AND event_time IS NOT NULL
),
history_points AS (
    SELECT kind, gudang_id, event_time, max(reading) AS reading, bool_or(high) AS high FROM complete_history GROUP BY ALL
),
plausible_temperature AS (
    SELECT gudang_id, event_time, reading AS suhu
    FROM complete_history WHERE kind = 'temperature' AND reading BETWEEN -40 AND 125
),
statuses(hot, damp, status) AS (
    VALUES (true, true, 'PERINGATAN KRITIS - Bahaya tinggi! Barang berisiko rusak'),
           (true, false, 'Suhu tinggi, kelembaban normal'),
           (false, true, 'Kelembaban tinggi, suhu aman'),
           (false, false, 'Aman')
),
message_pairs AS (
    SELECT t.gudang_id, t.reading AS suhu, h.reading AS kelembaban, t.event_time, h.event_time AS humidity_time,
           t.kafka_timestamp AS t_arrival, h.kafka_timestamp AS h_arrival, hot, damp, status,
           t.kafka_partition AS t_partition, t.kafka_offset AS t_offset,
           h.kafka_partition AS h_partition, h.kafka_offset AS h_offset
    FROM messages t
    JOIN messages h ON t.gudang_id = h.gudang_id
     AND h.event_time BETWEEN t.event_time - INTERVAL 10 SECOND AND t.event_time + INTERVAL 10 SECOND
    JOIN statuses ON hot = t.high AND damp = h.high
    WHERE t.kind = 'temperature' AND h.kind = 'humidity'
),
history_pairs AS (
    SELECT t.gudang_id, t.reading AS suhu, h.reading AS kelembaban, t.event_time, h.event_time AS humidity_time,
           t.kafka_timestamp AS t_arrival, h.kafka_timestamp AS h_arrival, hot, damp, status
    FROM history t
    JOIN history h ON t.gudang_id = h.gudang_id
     AND h.event_time BETWEEN t.event_time - INTERVAL 10 SECOND AND t.event_time + INTERVAL 10 SECOND
    JOIN statuses ON hot = t.high AND damp = h.high
    WHERE t.kind = 'temperature' AND h.kind = 'humidity'
),
stays AS (
    SELECT lot_id, parent_lot_id, gudang_id, goods_class, units,
           make_timestamp(epoch_us(stored_from)) AS stored_from,
           coalesce(make_timestamp(epoch_us(stored_until)), 'infinity'::TIMESTAMP) AS stored_until
    FROM stock_lots
),
winning_changes AS (
    SELECT gudang_id, kind, change_id, make_timestamp(epoch_us(valid_from)) AS valid_from,
           coalesce(upper_limit, CASE kind WHEN 'temperature' THEN 80 ELSE 70 END) AS upper_limit
    FROM limit_changes
    WHERE kind IN ('temperature', 'humidity')
    QUALIFY row_number() OVER (PARTITION BY gudang_id, kind, valid_from ORDER BY recorded_at DESC, change_id DESC) = 1
)
