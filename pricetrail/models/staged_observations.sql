SELECT *,
       round((base_price - price) / nullif(base_price, 0) * 100 * 100) / 100 + 0.0 AS discount_pct
FROM (
    SELECT * REPLACE (
        CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(base_price) THEN base_price END AS base_price,
        CASE WHEN isfinite(rating) THEN rating END AS rating,
        CAST(scraped_at AS TIMESTAMP) AS scraped_at
    )
    FROM raw_products
)
