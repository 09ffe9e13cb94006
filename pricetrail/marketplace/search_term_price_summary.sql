WITH latest AS (
    SELECT *, CASE WHEN rating IS NOT NULL AND review_count > 0 THEN review_count END AS weight
    FROM @usable_listings
    QUALIFY row_number() OVER (
        PARTITION BY search_term, asin ORDER BY scraped_at DESC, price, rating, review_count
    ) = 1
)
SELECT search_term,
       count(*) AS listing_count,
       count(price) AS priced_count,
       min(price) AS min_price,
       median(price) AS median_price,
       max(price) AS max_price,
       sum(rating * weight) / sum(weight) AS weighted_rating
FROM latest
GROUP BY ALL
