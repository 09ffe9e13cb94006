SELECT CAST(row_number() OVER (
           ORDER BY price_change, product_id, price_date, product_name, category
       ) AS INTEGER) AS drop_rank,
       *
FROM @daily_history
WHERE price_trend = 'PRICE_DROP'
QUALIFY drop_rank <= 10
