WITH products AS (SELECT DISTINCT product_name, category FROM raw_products)
SELECT (SELECT count(*) FROM products) AS total_products,
       count(*) AS price_drops,
       -avg(price_change) AS avg_price_drop,
       printf(
           '$%.2f', round_even(round(-avg(price_change) * 100, 8), 0) / 100
       ) AS avg_price_drop_text,
       (SELECT count(*) FROM (SELECT DISTINCT category FROM products)) AS categories
FROM @daily_history
WHERE price_trend = 'PRICE_DROP'
