-- Means are fractions of whole ten-thousandths, so that equal means compare equal.
WITH totals AS (
    SELECT product_id, product_name, category, CAST(scraped_at AS DATE) AS price_date,
           sum(CAST(round(price * 10000) AS HUGEINT)) AS units,
           count(price) AS n,
           min(price) AS lowest,
           max(price) AS highest,
           sum(CAST(round(rating * 10000) AS HUGEINT)) / (count(rating) * 10000) AS stars
    FROM @staged_observations
    GROUP BY ALL
), linked AS (
    SELECT *, lag(units) OVER product AS units_before, lag(n) OVER product AS n_before
    FROM totals
    WINDOW product AS (PARTITION BY product_id ORDER BY price_date, product_name, category)
)
SELECT product_id, product_name, category, price_date,
       units / (n * 10000) AS avg_price,
       lowest AS min_price,
       highest AS max_price,
       stars AS avg_rating,
       units_before / (n_before * 10000) AS prev_price,
       (units * n_before - units_before * n) / (n * n_before * 10000) AS price_change,
       CASE sign(units * n_before - units_before * n)
           WHEN -1 THEN 'PRICE_DROP' WHEN 1 THEN 'PRICE_INCREASE' ELSE 'NO_CHANGE'
       END AS price_trend
FROM linked
