WITH daily AS @daily_prices
SELECT now.product_id, now.price_date, now.price,
       min(past.price) AS previous_low,
       first(past.price_date ORDER BY past.price, past.price_date) AS previous_low_date
FROM daily AS now
JOIN daily AS past ON past.product_id = now.product_id AND past.price_date < now.price_date
GROUP BY ALL
HAVING now.price < previous_low
