SELECT gudang_id, date_trunc('week', hour_start)::DATE AS week_start, count(*) AS "hours", avg(x) AS mean_suhu,
       -10000 / ln(avg(exp(-10000 / (x + 273.15)))) - 273.15 AS kinetic_suhu
FROM (SELECT gudang_id, date_trunc('hour', event_time) AS hour_start, avg(suhu) AS x FROM plausible_temperature GROUP BY ALL)
GROUP BY ALL
