SELECT product_id, product_name, category, CAST(scraped_at AS DATE) AS price_date,
       count(*) AS observation_count,
       fsum(price) / count(price) AS avg_price,
       min(price) AS min_price,
       max(price) AS max_price,
       fsum(rating) / count(rating) AS avg_rating
FROM @staged_observations
WHERE scraped_at IS NOT NULL
GROUP BY ALL
