WITH totals AS (
    SELECT group_id, CAST(scraped_at AS DATE) AS price_date,
           count(DISTINCT product_id) AS id_count,
           sum(CAST(round(price * 10000) AS HUGEINT)) AS units,
           count(price) AS n
    FROM @staged_observations JOIN @product_identity_groups USING (product_id)
    WHERE scraped_at IS NOT NULL
    GROUP BY ALL
)
SELECT group_id, price_date, id_count,
       units / (n * 10000) AS avg_price,
       lag(units / (n * 10000)) OVER days AS prev_price,
       (units * lag(n) OVER days - lag(units) OVER days * n)
           / (n * lag(n) OVER days * 10000) AS price_change,
       CASE sign(price_change)
           WHEN -1 THEN 'PRICE_DROP' WHEN 1 THEN 'PRICE_INCREASE' ELSE 'NO_CHANGE'
       END AS price_trend
FROM totals
WINDOW days AS (PARTITION BY group_id ORDER BY price_date)
