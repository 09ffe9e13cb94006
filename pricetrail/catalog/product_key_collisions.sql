SELECT product_key,
       count(DISTINCT product_name) AS name_count,
       count(DISTINCT category) AS category_count,
       min(product_name) AS first_name,
       max(product_name) AS last_name
FROM @product_keys
WHERE product_key IS NOT NULL
GROUP BY ALL
HAVING name_count >= 2
