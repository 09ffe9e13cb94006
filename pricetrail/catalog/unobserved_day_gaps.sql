WITH seen AS (
    SELECT DISTINCT product_id, CAST(scraped_at AS DATE) AS day
    FROM @staged_observations
    WHERE product_id IS NOT NULL AND scraped_at IS NOT NULL
), unseen AS (
    SELECT product_id,
           first_day + CAST(
               unnest(range((SELECT max(day) FROM seen) - first_day + 1)) AS INTEGER
           ) AS day
    FROM (SELECT product_id, min(day) AS first_day FROM seen GROUP BY ALL)
    EXCEPT
    SELECT * FROM seen
)
SELECT product_id,
       min(day) AS gap_start,
       max(day) AS gap_end,
       CAST(count(*) AS INTEGER) AS gap_days,
       max(day) = (SELECT max(day) FROM seen) AS is_open
FROM (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY product_id ORDER BY day) AS INTEGER) AS run
    FROM unseen
)
GROUP BY product_id, run
