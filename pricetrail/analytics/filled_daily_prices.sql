WITH daily AS @daily_prices, calendar AS (
    SELECT product_id, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS day
    FROM (
        SELECT product_id, min(price_date) AS first_day, max(price_date) AS last_day
        FROM daily GROUP BY ALL
    )
)
SELECT calendar.product_id, day AS price_date, price,
       CAST(day - daily.price_date AS INTEGER) AS age_days,
       day > daily.price_date AS is_filled
FROM calendar
ASOF JOIN daily ON daily.product_id = calendar.product_id AND day >= daily.price_date
