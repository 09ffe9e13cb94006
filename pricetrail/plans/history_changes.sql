WITH earlier AS @daily_history, later AS @corrected_history
SELECT coalesce(o.product_id, n.product_id) AS product_id,
       coalesce(o.product_name, n.product_name) AS product_name,
       coalesce(o.category, n.category) AS category,
       coalesce(o.price_date, n.price_date) AS price_date,
       CASE
           WHEN o.price_trend IS NULL THEN 'added'
           WHEN n.price_trend IS NULL THEN 'removed'
           WHEN o.avg_price IS DISTINCT FROM n.avg_price
             OR o.min_price IS DISTINCT FROM n.min_price
             OR o.max_price IS DISTINCT FROM n.max_price
             OR o.avg_rating IS DISTINCT FROM n.avg_rating THEN 'restated'
           WHEN o.prev_price IS DISTINCT FROM n.prev_price THEN 'follow_on'
       END AS change_kind,
       o.avg_price AS old_avg_price,
       n.avg_price AS new_avg_price,
       o.price_trend AS old_trend,
       n.price_trend AS new_trend
FROM earlier AS o
FULL JOIN later AS n
  ON o.product_id IS NOT DISTINCT FROM n.product_id
 AND o.product_name IS NOT DISTINCT FROM n.product_name
 AND o.category IS NOT DISTINCT FROM n.category
 AND o.price_date IS NOT DISTINCT FROM n.price_date
WHERE change_kind IS NOT NULL
