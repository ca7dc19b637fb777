WITH entries AS (
    SELECT kind AS report,
           [gudang_id, reading::VARCHAR, coalesce(strftime(event_time, '%Y-%m-%d %H:%M:%S'), 'N/A')] AS cells,
           [10, CASE kind WHEN 'temperature' THEN 5 ELSE 11 END, 19] AS widths
    FROM messages WHERE high
    UNION ALL
    SELECT 'combined', [gudang_id, suhu::VARCHAR, kelembaban::VARCHAR, replace(status, 'PERINGATAN KRITIS - ', '')],
           [10, 5, 11, 35]
    FROM message_pairs
)
SELECT report,
       '| ' || array_to_string(
           list_transform(
               list_transform(cells, lambda cell: coalesce(cell, 'None')),
               lambda cell, i: cell || repeat(' ', greatest(widths[i] - length(cell), 0))
           ),
           ' | '
       ) || ' |' AS line
FROM entries
