WITH fields AS (
    SELECT DISTINCT ON (kind, kafka_partition, kafka_offset, entry.key)
           kind, field, kafka_timestamp, entry.key AS field_name,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN regexp_full_match(entry.value::VARCHAR, '-?\d+') THEN 'integer'
                WHEN entry.type = 'DOUBLE' THEN 'fractional'
                ELSE lower(entry.type) END AS json_type
    FROM raw_messages, json_each(body) entry
)
SELECT kind, field_name, json_type, count(*) AS messages,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
       (field_name IN ('gudang_id', 'timestamp') AND json_type = 'string')
       OR (field_name = field AND json_type = 'integer') AS expected
FROM fields GROUP BY kind, field, field_name, json_type
