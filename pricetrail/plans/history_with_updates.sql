WITH together AS @observations_with_updates
SELECT * FROM (WITH raw_products AS (FROM together) FROM @daily_history)
