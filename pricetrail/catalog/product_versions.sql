WITH days AS (
    SELECT product_id, CAST(scraped_at AS DATE) AS day, product_name, category, base_price
    FROM @staged_observations
    WHERE product_id IS NOT NULL AND scraped_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, day ORDER BY scraped_at DESC, product_name, category, base_price
    ) = 1
), runs AS (
    SELECT product_id, product_name, category, base_price, min(day) AS valid_from
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY product_id ORDER BY day) - row_number() OVER (
                   PARTITION BY product_id, product_name, category, base_price ORDER BY day
               ) AS run
        FROM days
    )
    GROUP BY product_id, product_name, category, base_price, run
)
SELECT product_id,
       CAST(row_number() OVER product AS INTEGER) AS version_no,
       product_name, category, base_price, valid_from,
       lead(valid_from) OVER product AS valid_to,
       valid_to IS NULL AS is_current
FROM runs
WINDOW product AS (PARTITION BY product_id ORDER BY valid_from)
