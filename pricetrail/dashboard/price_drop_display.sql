SELECT drop_rank,
       product_name AS product,
       CAST(price_date AS TIMESTAMP) AS drop_time,
       round_even(round(avg_price * 100, 8), 0) / 100 AS current_price,
       round_even(round(price_change * 100, 8), 0) / 100 AS price_drop
FROM @biggest_price_drops
