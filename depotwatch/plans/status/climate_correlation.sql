SELECT gudang_id, count(*) AS pairs,
       CASE WHEN min(suhu) < max(suhu) AND min(kelembaban) < max(kelembaban)
            THEN corr(kelembaban, suhu) END AS correlation,
       CASE WHEN min(suhu) < max(suhu) THEN regr_slope(kelembaban, suhu) END AS slope
FROM history_pairs
WHERE suhu BETWEEN -40 AND 125 AND kelembaban BETWEEN 0 AND 100
GROUP BY gudang_id HAVING pairs >= 30
