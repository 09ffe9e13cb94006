WITH mentions AS (
    SELECT product_name, true AS is_tracked FROM tracked_products
    UNION ALL BY NAME
    SELECT product_name, false AS is_tracked, product_id, scraped_at FROM @staged_observations
)
SELECT trim(
           regexp_replace(lower(nfc_normalize(product_name)), '[\t-\r\x85\p{Z}]+', ' ', 'g')
       ) AS name_key,
       CASE WHEN bool_and(is_tracked) THEN 'never_observed'
            WHEN bool_or(is_tracked) THEN 'observed'
            ELSE 'untracked'
       END AS status,
       count(*) FILTER (is_tracked) AS tracked_rows,
       count(*) FILTER (NOT is_tracked) AS observation_count,
       count(DISTINCT product_id) AS id_count,
       max(scraped_at) AS last_seen
FROM mentions
WHERE name_key <> ''
GROUP BY name_key
