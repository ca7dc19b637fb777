SELECT kind, gudang_id, event_time, first_reading, last_reading AS reading, corrected_at,
       CASE WHEN first_reading > default_limit AND last_reading <= default_limit THEN 'false_alarm'
            WHEN first_reading <= default_limit AND last_reading > default_limit THEN 'missed_alert'
            ELSE 'none' END AS effect
FROM (
    SELECT kind, gudang_id, event_time, default_limit, max(kafka_timestamp) AS corrected_at,
           first(reading ORDER BY kafka_timestamp, reading DESC) AS first_reading,
           last(reading ORDER BY kafka_timestamp, reading) AS last_reading
    FROM (FROM complete_history UNION ALL BY NAME FROM complete_messages)
    GROUP BY ALL
)
WHERE first_reading <> last_reading
