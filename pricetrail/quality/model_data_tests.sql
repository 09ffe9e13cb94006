WITH staged AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, source, scraped_at) AS copies
    FROM @staged_observations
), history AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, price_date) AS copies FROM @daily_history
), outcomes AS (
    SELECT count(*) AS checked_rows, unnest(map_entries(MAP {
        'id_present': count(*) - count(product_id),
        'time_present': count(*) - count(scraped_at),
        'price_present': count(*) - count(price),
        'price_positive': count(*) FILTER (price <= 0),
        'base_price_positive': count(*) FILTER (base_price <= 0),
        'rating_in_range': count(*) FILTER (rating < 0 OR rating > 5),
        'reviews_not_negative': count(*) FILTER (review_count < 0),
        'observation_unique': count(product_id || source || scraped_at) FILTER (copies > 1)
    })) AS test
    FROM staged
    UNION ALL
    SELECT count(*),
           {key: 'history_day_unique', value: count(product_id || price_date) FILTER (copies > 1)}
    FROM history
)
SELECT test.key AS test_name, checked_rows, test.value AS failing_rows, test.value = 0 AS passed
FROM outcomes
