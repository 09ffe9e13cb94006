SELECT product_id, price_date, sum(units) / (count(*) * 10000) AS price
FROM @offers
GROUP BY ALL
