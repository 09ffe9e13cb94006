SELECT product_name, category FROM raw_products GROUP BY ALL
