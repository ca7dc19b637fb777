WITH described AS (
    SELECT gudang_id, high, coalesce(region_name, 'unknown') AS area, coalesce(goods_class, 'unknown') AS goods
    FROM history LEFT JOIN warehouses USING (gudang_id) WHERE reading IS NOT NULL
)
SELECT ['region_goods', 'region', 'goods', 'total'][grouping(area, goods) + 1] AS grain,
       coalesce(area, 'all') AS region_name, coalesce(goods, 'all') AS goods_class, count(*) AS readings,
       count(*) FILTER (high) AS alerts, alerts / readings AS alert_share,
       count(DISTINCT gudang_id) FILTER (high) AS alerting_warehouses
FROM described GROUP BY CUBE (area, goods) HAVING count(*) > 0
