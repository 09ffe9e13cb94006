WITH daily AS @daily_prices, pairs AS (
    SELECT now.*, past.price AS past_price, now.price_date - past.price_date AS age
    FROM daily AS now JOIN daily AS past USING (product_id)
    WHERE age BETWEEN 0 AND 30
)
SELECT product_id, price_date, price,
       avg(past_price) FILTER (age < 7) AS avg_7d,
       avg(past_price) FILTER (age < 30) AS avg_30d,
       CAST(count(*) FILTER (age < 30) AS INTEGER) AS days_30d,
       min(past_price) FILTER (age > 0) AS prior_low_30d,
       max(past_price) FILTER (age > 0) AS prior_high_30d
FROM pairs
GROUP BY ALL
