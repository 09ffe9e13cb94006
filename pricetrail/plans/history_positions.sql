SELECT *,
       row_number() OVER (
           ORDER BY product_id, price_date DESC, product_name, category
       ) AS product_position,
       row_number() OVER (
           ORDER BY price_date DESC, product_id, product_name, category
       ) AS newest_position
FROM @daily_history
