WITH last_days AS (
    SELECT product_id, max(price_date) AS reference_date,
           arg_max(price, price_date) AS reference_price
    FROM @daily_prices
    GROUP BY ALL
)
SELECT update_id, product_id, source, scraped_at, price, reference_date, reference_price,
       price - reference_price AS price_change
FROM @staged_updates JOIN last_days USING (product_id)
WHERE CAST(scraped_at AS DATE) > reference_date AND price > 0 AND price < reference_price
