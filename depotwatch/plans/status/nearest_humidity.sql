WITH partners AS (
    SELECT gudang_id, event_time, kelembaban, humidity_time
    FROM history_pairs WHERE kelembaban IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gudang_id, event_time
        ORDER BY abs(epoch_us(humidity_time) - epoch_us(event_time)), humidity_time, kelembaban DESC
    ) = 1
)
SELECT gudang_id, reading AS suhu, event_time, kelembaban, humidity_time, status
FROM complete_history
LEFT JOIN partners USING (gudang_id, event_time)
JOIN statuses ON hot = high AND damp = coalesce(kelembaban > 70, false)
WHERE kind = 'temperature'
