WITH plausible AS (
    SELECT *
    FROM raw_products
    WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0
    QUALIFY round(price * 10000) / median(round(price * 10000)) OVER (PARTITION BY product_id)
        BETWEEN 0.5 AND 2
)
SELECT * FROM (WITH raw_products AS (FROM plausible) FROM @biggest_price_drops)
