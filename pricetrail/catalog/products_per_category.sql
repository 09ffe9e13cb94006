SELECT category, count(product_name) AS product_count
FROM @product_catalog
WHERE category IS NOT NULL
GROUP BY ALL
