SELECT product_id, source, product_name, category, price, base_price, discount_pct, scraped_at
FROM @offers
QUALIFY row_number() OVER (
    PARTITION BY product_id, source
    ORDER BY scraped_at DESC, price, base_price, product_name, category
) = 1
