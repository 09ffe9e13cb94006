WITH files AS (
    SELECT file_id,
           coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
           ['product_id', 'product_name', 'category', 'price', 'base_price', 'rating',
            'review_count', 'scraped_at', 'source'] AS declared
    FROM @split_lines
    GROUP BY file_id
)
SELECT file_id,
       names = declared AS header_matches,
       coalesce(
           array_to_string([name FOR name IN declared IF name NOT IN names], ','), ''
       ) AS missing_columns,
       coalesce(
           array_to_string([name FOR name IN names IF name NOT IN declared], ','), ''
       ) AS extra_columns,
       coalesce(records, 0) AS record_count,
       coalesce(faulty, 0) AS rejected_count,
       record_count - rejected_count AS accepted_count
FROM files
LEFT JOIN (
    SELECT file_id, count(*) AS records, count(reason) AS faulty FROM @checked_records GROUP BY ALL
) USING (file_id)
