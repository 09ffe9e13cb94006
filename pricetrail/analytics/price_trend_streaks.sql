WITH placed AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY product_id ORDER BY price_date, product_name, category
           ) AS place
    FROM @daily_history
    WHERE product_id IS NOT NULL AND price_date IS NOT NULL
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY product_id, price_trend ORDER BY place) AS run
    FROM placed
)
SELECT product_id,
       CAST(
           row_number() OVER (PARTITION BY product_id ORDER BY min(place)) AS INTEGER
       ) AS streak_no,
       price_trend,
       min(price_date) AS start_date,
       max(price_date) AS end_date,
       count(*) AS streak_length,
       sum(price_change) AS total_change
FROM runs
GROUP BY product_id, price_trend, run
