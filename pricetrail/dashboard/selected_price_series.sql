SELECT selection_id, product_name,
       row_number() OVER (
           PARTITION BY selection_id, product_name ORDER BY price_date, product_id, category
       ) AS point_no,
       product_id, price_date, avg_price
FROM @selected_names JOIN @daily_history USING (product_name)
