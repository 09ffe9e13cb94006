WITH steps AS (
    SELECT *, lag(price) OVER days AS before, max(price) OVER days AS peak
    FROM @daily_prices
    WINDOW days AS (PARTITION BY product_id ORDER BY price_date)
), profiles AS (
    SELECT product_id,
           count(*) AS priced_days,
           avg(price) AS mean_price,
           stddev_samp(price) / avg(price) AS volatility,
           count(*) FILTER (price < before) AS drop_count,
           count(*) FILTER (price > before) AS rise_count,
           CASE WHEN count(*) > 1 THEN regr_slope(
               price, price_date - DATE '2000-01-01'
           ) END AS slope_per_day,
           max(1 - price / peak) AS max_fall
    FROM steps
    GROUP BY product_id
)
SELECT * REPLACE (
    if(abs(volatility) <= 1e-9, 0, volatility) AS volatility,
    if(abs(slope_per_day) <= 1e-9, 0, slope_per_day) AS slope_per_day,
    if(abs(max_fall) <= 1e-9, 0, max_fall) AS max_fall
)
FROM profiles
