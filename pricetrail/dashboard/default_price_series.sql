SELECT product_name, product_id, category, CAST(price_date AS TIMESTAMP) AS price_time, avg_price
FROM @daily_history
WHERE product_name IN (SELECT product_name FROM @product_picker_options WHERE is_default)
