SELECT product_id, price_date,
       count(*) AS source_count,
       first(source ORDER BY price, source) AS cheapest_source,
       min(price) AS lowest_price,
       max(price) AS highest_price,
       100 * (max(price) - min(price)) / min(price) AS spread_pct
FROM (
    SELECT product_id, price_date, source, sum(units) / (count(*) * 10000) AS price
    FROM @offers
    WHERE source IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING source_count >= 2
