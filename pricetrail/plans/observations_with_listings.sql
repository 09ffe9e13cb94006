WITH stored AS @staged_observations
SELECT * FROM stored
UNION ALL (
    SELECT asin, title, NULL, price, NULL, rating, review_count, scraped_at, source, NULL
    FROM @usable_listings
    EXCEPT
    SELECT * FROM stored
)
