WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM history),
wide_pairs AS (
    SELECT t.row_id AS t_id, h.row_id AS h_id, t.high AND h.high AS is_critical,
           abs(epoch_us(t.event_time) - epoch_us(h.event_time)) AS apart
    FROM numbered t
    JOIN numbered h ON t.gudang_id = h.gudang_id
     AND h.event_time BETWEEN t.event_time - INTERVAL 600 SECOND AND t.event_time + INTERVAL 600 SECOND
    WHERE t.kind = 'temperature' AND h.kind = 'humidity'
)
SELECT tolerance_seconds, count(apart) AS pairs, count(*) FILTER (is_critical) AS critical_pairs,
       count(DISTINCT t_id) AS paired_temperature, count(DISTINCT h_id) AS paired_humidity
FROM (SELECT unnest([1, 2, 5, 10, 30, 60, 600]) AS tolerance_seconds)
LEFT JOIN wide_pairs ON apart <= tolerance_seconds * 1000000
GROUP BY tolerance_seconds
