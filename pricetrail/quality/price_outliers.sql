WITH priced AS (
    SELECT *, round(price * 10000) AS units
    FROM @staged_observations
    WHERE product_id IS NOT NULL AND price IS NOT NULL
), medians AS (
    SELECT product_id, median(units) AS middle FROM priced WHERE price > 0 GROUP BY ALL
)
SELECT product_id, source, scraped_at, price,
       middle / 10000 AS median_price,
       CASE WHEN price <= 0 THEN 'not_positive'
            WHEN units > 5 * middle THEN 'too_high'
            WHEN 5 * units < middle THEN 'too_low'
       END AS reason
FROM priced LEFT JOIN medians USING (product_id)
WHERE reason IS NOT NULL
