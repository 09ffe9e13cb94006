WITH means AS (
    SELECT category, product_id, price_date, avg(price) AS price
    FROM @offers
    WHERE category IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT category, price_date,
           count(price_before) AS matched_products,
           coalesce(geomean(price / price_before), 1) AS daily_link
    FROM means
    LEFT JOIN (
        SELECT category, product_id, price_date + 1 AS price_date, price AS price_before FROM means
    )
        USING (category, product_id, price_date)
    GROUP BY category, price_date
)
SELECT *, 100 * product(daily_link) OVER (PARTITION BY category ORDER BY price_date) AS price_index
FROM links
