WITH RECURSIVE hourly AS (
    SELECT *, row_number() OVER (PARTITION BY gudang_id ORDER BY hour_start) AS hour_no
    FROM (
        SELECT gudang_id, date_trunc('hour', event_time) AS hour_start,
               list_sort(list(reading))[(count(*) + 1) // 2] AS hour_median
        FROM complete_history WHERE kind = 'temperature' GROUP BY 1, 2
    )
),
chart(gudang_id, hour_no, baseline, excess) AS (
    SELECT gudang_id, 24::BIGINT, list_sort(list(hour_median))[12], 0::BIGINT FROM hourly WHERE hour_no <= 24 GROUP BY 1
    UNION ALL
    SELECT h.gudang_id, h.hour_no, baseline, greatest(0, excess + hour_median - baseline - 1)
    FROM chart c JOIN hourly h ON h.gudang_id = c.gudang_id AND h.hour_no = c.hour_no + 1
)
SELECT gudang_id, hour_start, hour_median, baseline, excess, excess > 24 AS drifting
FROM chart JOIN hourly USING (gudang_id, hour_no) WHERE hour_no > 24
