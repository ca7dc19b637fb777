SELECT gudang_id, event_time::DATE AS event_day, count(*) AS pairs, count(*) FILTER (hot AND damp) AS critical,
       count(*) FILTER (hot AND NOT damp) AS temperature_only, count(*) FILTER (damp AND NOT hot) AS humidity_only,
       count(*) FILTER (NOT hot AND NOT damp) AS safe, critical / pairs AS critical_share
FROM history_pairs GROUP BY 1, 2
