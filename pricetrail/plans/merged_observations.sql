WITH winners AS (
    SELECT * EXCLUDE (update_id, batch_no)
    FROM @staged_updates
    WHERE product_id IS NOT NULL AND source IS NOT NULL AND scraped_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, source, scraped_at ORDER BY batch_no DESC, update_id DESC
    ) = 1
)
SELECT * FROM @staged_observations ANTI JOIN winners USING (product_id, source, scraped_at)
UNION ALL
SELECT * FROM winners
