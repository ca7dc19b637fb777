SELECT kind AS report, 1 AS line_no,
       'Gudang ' || coalesce(gudang_id, 'None')
       || CASE kind WHEN 'temperature' THEN ': Suhu ' || reading || '°C' ELSE ': Kelembaban ' || reading || '%' END AS line
FROM messages WHERE high
UNION ALL
SELECT 'combined', unnest([1, 2, 3, 4, 5]), unnest([
    'Gudang ' || gudang_id || ':',
    '  - Suhu: ' || coalesce(suhu::VARCHAR, 'None') || '°C',
    '  - Kelembaban: ' || coalesce(kelembaban::VARCHAR, 'None') || '%',
    '  - Status: ' || status,
    repeat('-', 40)
])
FROM message_pairs
