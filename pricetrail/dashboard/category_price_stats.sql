SELECT category,
       fsum(avg_price) / count(avg_price) AS avg_price,
       min(min_price) AS lowest_price,
       max(max_price) AS highest_price,
       count(DISTINCT product_id) AS product_count
FROM @daily_history
GROUP BY ALL
