WITH weeks AS (
    SELECT product_id, CAST(date_trunc('week', scraped_at) AS DATE) AS week_start,
           last(review_count ORDER BY scraped_at, review_count) AS review_count,
           avg(rating) AS avg_rating
    FROM @staged_observations
    WHERE product_id IS NOT NULL AND scraped_at IS NOT NULL AND review_count >= 0
    GROUP BY ALL
)
SELECT *,
       review_count - lag(review_count) OVER product AS reviews_gained,
       CAST((week_start - lag(week_start) OVER product) // 7 AS INTEGER) AS weeks_since
FROM weeks
WINDOW product AS (PARTITION BY product_id ORDER BY week_start)
