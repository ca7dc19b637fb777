WITH seconds AS (
    SELECT kind, kafka_partition, date_trunc('second', kafka_timestamp) AS clock_second, count(*) AS n,
           sum(coalesce(octet_length(payload), 0)) AS size
    FROM raw_messages GROUP BY ALL
),
hourly AS (
    SELECT kind, kafka_partition, date_trunc('hour', clock_second) AS hour_start, sum(n)::BIGINT AS messages,
           sum(size)::BIGINT AS payload_bytes, max(n) AS peak_per_second
    FROM seconds GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY kind, hour_start) AS topic_share FROM hourly
