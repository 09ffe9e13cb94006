SELECT CASE grouping(category, source, month_start)
           WHEN 0 THEN 'month' WHEN 1 THEN 'source' WHEN 3 THEN 'category' ELSE 'total'
       END AS grain,
       category, source, month_start,
       count(*) AS observation_count,
       count(*) FILTER (discount_pct > 0) AS discounted_count,
       avg(CAST(discount_pct AS DECIMAL(30, 2))) AS avg_discount_pct,
       max(discount_pct) AS max_discount_pct
FROM (
    SELECT *, CAST(date_trunc('month', scraped_at) AS DATE) AS month_start FROM @staged_observations
)
GROUP BY ROLLUP (category, source, month_start)
