WITH centred AS (
    SELECT *, median(reading::DOUBLE) OVER (PARTITION BY kind, gudang_id, event_time::DATE) AS day_median
    FROM complete_history
)
SELECT kind, gudang_id, event_time, reading, day_median, median(abs(reading - day_median)) OVER w AS day_mad
FROM centred
WINDOW w AS (PARTITION BY kind, gudang_id, event_time::DATE)
QUALIFY count(*) OVER w >= 10 AND abs(reading - day_median) > 5 * greatest(day_mad, 1)
