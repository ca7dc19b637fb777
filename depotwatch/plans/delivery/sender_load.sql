SELECT kind, gudang_id, sum(n)::BIGINT AS messages, max(n) AS peak_per_minute,
       sum(n) / sum(sum(n)) OVER (PARTITION BY kind) AS topic_share
FROM (SELECT kind, gudang_id, date_trunc('minute', event_time), count(*) AS n FROM located_messages GROUP BY ALL)
GROUP BY kind, gudang_id
