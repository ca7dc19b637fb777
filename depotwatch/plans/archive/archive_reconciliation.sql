WITH sent AS (
    SELECT kind, gudang_id, reading, kafka_timestamp, event_time FROM messages m
    WHERE kafka_timestamp <= (SELECT max(kafka_timestamp) FROM history WHERE kind = m.kind)
),
kept AS (
    SELECT kind, gudang_id, reading, kafka_timestamp, event_time FROM history h
    WHERE kafka_timestamp >= (SELECT min(kafka_timestamp) FROM messages WHERE kind = h.kind)
)
SELECT kind, date_trunc('minute', kafka_timestamp) AS minute_start,
       count(*) FILTER (part = 'sent') AS messages, count(*) FILTER (part = 'kept') AS archived,
       count(*) FILTER (part = 'missing') AS missing, count(*) FILTER (part = 'surplus') AS surplus
FROM (
    SELECT 'sent' AS part, * FROM sent
    UNION ALL SELECT 'kept', * FROM kept
    UNION ALL SELECT 'missing', * FROM (FROM sent EXCEPT ALL FROM kept)
    UNION ALL SELECT 'surplus', * FROM (FROM kept EXCEPT ALL FROM sent)
)
GROUP BY ALL
