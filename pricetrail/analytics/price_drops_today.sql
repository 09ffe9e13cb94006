SELECT product_id, product_name, category, price_date, avg_price, prev_price, price_change,
       CASE WHEN prev_price > 0 THEN -100 * price_change / prev_price END AS drop_pct
FROM @daily_history
QUALIFY price_date = max(price_date) OVER () AND price_trend = 'PRICE_DROP'
