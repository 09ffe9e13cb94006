SELECT product_name,
       row_number() OVER (ORDER BY product_name) AS option_no,
       option_no <= 3 AS is_default
FROM (SELECT DISTINCT product_name FROM raw_products WHERE product_name IS NOT NULL)
