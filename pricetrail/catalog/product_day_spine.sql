WITH seen AS (
    SELECT product_name, category, CAST(scraped_at AS DATE) AS price_date, count(*) AS n
    FROM @staged_observations
    GROUP BY ALL
), spine AS (
    SELECT *, (SELECT max(price_date) FROM seen) - 89 + day_offset AS price_date
    FROM (
        SELECT DISTINCT product_name, category, CAST(unnest(range(90)) AS INTEGER) AS day_offset
        FROM tracked_products
        WHERE product_name IS NOT NULL
    )
)
SELECT spine.product_name, spine.category, spine.price_date, day_offset,
       coalesce(n, 0) AS observation_count
FROM spine
LEFT JOIN seen
    ON seen.product_name = spine.product_name
    AND seen.category IS NOT DISTINCT FROM spine.category
    AND seen.price_date = spine.price_date
WHERE spine.price_date IS NOT NULL
