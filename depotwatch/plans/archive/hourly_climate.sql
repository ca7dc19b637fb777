SELECT gudang_id, date_trunc('hour', event_time) AS hour_start,
       count(suhu) AS suhu_count, min(suhu) AS suhu_min, max(suhu) AS suhu_max, avg(suhu) AS suhu_mean,
       count(*) FILTER (suhu > 80) AS suhu_alerts,
       count(kelembaban) AS kelembaban_count, min(kelembaban) AS kelembaban_min, max(kelembaban) AS kelembaban_max,
       avg(kelembaban) AS kelembaban_mean, count(*) FILTER (kelembaban > 70) AS kelembaban_alerts
FROM (
    SELECT *, if(kind = 'temperature', reading, NULL) AS suhu, if(kind = 'humidity', reading, NULL) AS kelembaban
    FROM complete_history
)
GROUP BY ALL
