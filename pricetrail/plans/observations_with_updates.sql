SELECT * FROM raw_products
UNION ALL
SELECT * EXCLUDE (update_id, batch_no) FROM product_updates
