WITH daily AS (
    SELECT event_time::DATE AS event_day, gudang_id,
           count(DISTINCT date_trunc('minute', event_time)) AS critical_minutes, max(suhu) AS peak_suhu
    FROM history_pairs WHERE hot AND damp GROUP BY ALL
)
SELECT event_day,
       row_number() OVER (
           PARTITION BY event_day ORDER BY critical_minutes DESC, peak_suhu DESC, gudang_id
       )::INTEGER AS place,
       gudang_id, critical_minutes, peak_suhu
FROM daily QUALIFY place <= 10
