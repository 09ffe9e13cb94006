SELECT *, CAST(scraped_at AS DATE) AS price_date, CAST(round(price * 10000) AS HUGEINT) AS units
FROM @staged_observations
WHERE product_id IS NOT NULL AND scraped_at IS NOT NULL AND price > 0
