SELECT gudang_id, suhu, kelembaban, event_time, status,
       CASE WHEN t_late AND h_late THEN 'both' WHEN t_late THEN 'temperature' WHEN h_late THEN 'humidity'
            ELSE 'none' END AS delayed_side
FROM (
    SELECT *, t_arrival > event_time + INTERVAL 10 SECOND AS t_late,
           h_arrival > humidity_time + INTERVAL 10 SECOND AS h_late
    FROM history_pairs
)
