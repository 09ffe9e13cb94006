SELECT category,
       CAST(row_number() OVER (
           PARTITION BY category ORDER BY discount_pct DESC, product_id, source
       ) AS INTEGER) AS deal_rank,
       product_id, source, product_name, price, base_price, discount_pct
FROM @latest_product_prices
WHERE discount_pct > 0
    AND CAST(scraped_at AS DATE) > (
        SELECT CAST(max(scraped_at) AS DATE) - 7 FROM @staged_observations
    )
QUALIFY deal_rank <= 10
