SELECT DISTINCT *
FROM (
    SELECT selection_id, selected_at, unnest(product_names) AS product_name FROM product_selections
)
WHERE product_name IS NOT NULL
