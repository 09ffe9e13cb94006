SELECT * REPLACE (
    CASE WHEN isfinite(price) THEN price END AS price,
    CASE WHEN isfinite(rating) THEN rating END AS rating
)
FROM scraped_listings
WHERE asin <> ''
