WITH raw_products AS (FROM product_updates)
SELECT * FROM @staged_observations
