SELECT gudang_id, count(*) AS readings, list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay_micros,
       count(*) FILTER (delay < -10000000) AS ahead, count(*) FILTER (delay > 10000000) AS behind,
       CASE WHEN median_delay_micros < -10000000 THEN 'ahead'
            WHEN median_delay_micros > 10000000 THEN 'behind' ELSE 'ok' END AS verdict
FROM (SELECT gudang_id, epoch_us(kafka_timestamp) - epoch_us(event_time) AS delay FROM history)
WHERE gudang_id IS NOT NULL AND delay IS NOT NULL
GROUP BY gudang_id
