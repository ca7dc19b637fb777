WITH grid AS (
    SELECT suhu_limit::INTEGER AS suhu_limit, unnest(range(60, 81))::INTEGER AS kelembaban_limit
    FROM range(75, 91) limits(suhu_limit)
),
levels AS (SELECT kind, reading, count(*) AS n FROM history GROUP BY ALL),
pair_levels AS (SELECT gudang_id, suhu, kelembaban, count(*) AS n FROM history_pairs GROUP BY ALL)
SELECT suhu_limit, kelembaban_limit,
       (SELECT coalesce(sum(n), 0) FROM levels WHERE kind = 'temperature' AND reading > suhu_limit)::BIGINT
           AS temperature_alerts,
       (SELECT coalesce(sum(n), 0) FROM levels WHERE kind = 'humidity' AND reading > kelembaban_limit)::BIGINT
           AS humidity_alerts,
       coalesce(sum(n), 0)::BIGINT AS critical_pairs, count(DISTINCT gudang_id) AS critical_warehouses
FROM grid LEFT JOIN pair_levels ON suhu > suhu_limit AND kelembaban > kelembaban_limit
GROUP BY suhu_limit, kelembaban_limit
