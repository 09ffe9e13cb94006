SELECT * EXCLUDE (markers) REPLACE (
    if(list_contains(markers, product_id), NULL, product_id) AS product_id,
    if(list_contains(markers, product_name), NULL, product_name) AS product_name,
    if(list_contains(markers, category), NULL, category) AS category,
    if(isfinite(price), price, NULL) AS price,
    if(isfinite(base_price), base_price, NULL) AS base_price,
    if(isfinite(rating), rating, NULL) AS rating,
    if(list_contains(markers, scraped_at), NULL, scraped_at) AS scraped_at,
    if(list_contains(markers, source), NULL, source) AS source
)
FROM (SELECT *, @null_markers AS markers FROM raw_products)
