WITH merged AS (SELECT * EXCLUDE (discount_pct) FROM @merged_observations)
SELECT * FROM (WITH raw_products AS (FROM merged) FROM @daily_history)
