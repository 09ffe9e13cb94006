WITH priced AS (SELECT * FROM @staged_observations WHERE scraped_at IS NOT NULL AND price > 0)
SELECT selection_id, product_name,
       max(scraped_at) FILTER (scraped_at <= selected_at) AS observed_at,
       first(
           price ORDER BY scraped_at DESC, price
       ) FILTER (scraped_at <= selected_at) AS price_then,
       first(price ORDER BY scraped_at DESC, price) AS price_now,
       price_now - price_then AS change_since
FROM @selected_names LEFT JOIN priced USING (product_name)
GROUP BY selection_id, product_name
