SELECT 'kpi' AS panel,
       unnest(['total_products', 'price_drops', 'avg_price_drop', 'categories']) AS label,
       CAST(NULL AS DATE) AS price_date,
       unnest([total_products, price_drops, avg_price_drop, categories]) AS value
FROM @dashboard_kpis
UNION ALL
SELECT 'series', product_name, CAST(price_time AS DATE), avg_price FROM @default_price_series
UNION ALL
SELECT 'drops', product_name, price_date, price_change FROM @biggest_price_drops
UNION ALL
SELECT 'categories', category, NULL, avg_price FROM @category_price_stats
