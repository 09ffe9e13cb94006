WITH RECURSIVE named AS (
    SELECT DISTINCT product_id, product_name FROM raw_products WHERE product_id IS NOT NULL
), reached(product_id, other) AS (
    SELECT product_id, product_id FROM named
    UNION
    SELECT reached.product_id, far.product_id
    FROM reached
    JOIN named AS near ON near.product_id = reached.other AND near.product_name <> ''
    JOIN named AS far ON far.product_name = near.product_name
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(other) AS group_id FROM reached GROUP BY ALL)
