SELECT DISTINCT category, product_name,
       upper(left(category, 3)) || '--'
           || printf(
               '%04d', CAST('0x' || left(md5(product_name), 8) AS BIGINT) % 10000
           ) AS product_key
FROM tracked_products
