SELECT category,
       CAST(date_trunc('week', price_date) AS DATE) AS week_start,
       CAST(row_number() OVER (
           PARTITION BY category, week_start
           ORDER BY price_change, product_id, price_date, product_name
       ) AS INTEGER) AS drop_rank,
       product_id, product_name, price_date, avg_price, price_change
FROM @daily_history
WHERE price_trend = 'PRICE_DROP' AND price_date IS NOT NULL
QUALIFY drop_rank <= 10
