WITH moments AS (
    SELECT gudang_id, event_time, count(*) AS n, max(suhu) AS suhu, max(kelembaban) AS kelembaban,
           event_time > lag(event_time) OVER (PARTITION BY gudang_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM history_pairs WHERE hot AND damp GROUP BY gudang_id, event_time
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY gudang_id ORDER BY event_time) AS incident FROM moments)
SELECT gudang_id, min(event_time) AS started_at, max(event_time) AS ended_at, sum(n)::BIGINT AS pairs,
       max(suhu) AS peak_suhu, max(kelembaban) AS peak_kelembaban
FROM numbered GROUP BY gudang_id, incident
