SELECT DISTINCT gudang_id, event_time, count(*) OVER w AS readings, sum(suhu) OVER w / count(*) OVER w AS mean_suhu
FROM plausible_temperature
WINDOW w AS (PARTITION BY gudang_id ORDER BY epoch_us(event_time) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
QUALIFY readings >= 3 AND mean_suhu > 80
