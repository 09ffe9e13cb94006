WITH headers AS (
    SELECT file_id, fields AS names, @null_markers AS markers FROM @split_lines WHERE line_no = 1
), records AS (
    SELECT *, [if(list_contains(markers, field), NULL, field) FOR field IN fields] AS given
    FROM @split_lines LEFT JOIN headers USING (file_id)
    WHERE line_no > 1 AND line <> ''
), picked AS (
    SELECT *,
           [
               given[list_position(names, name)] FOR name IN [
                   'price', 'base_price', 'rating', 'review_count'
               ]
           ] AS texts,
           [
               if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
               FOR text IN texts
           ] AS numbers,
           given[list_position(names, 'scraped_at')] AS scraped_at
    FROM records
)
SELECT file_id, line_no, line,
       CASE WHEN (len(fields) <= len(names)) IS NOT TRUE THEN 'malformed'
            WHEN list_count(numbers) < list_count(texts) OR numbers[4] % 1 <> 0 THEN 'bad_number'
            WHEN NOT regexp_full_match(
                scraped_at, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?'
            )
                OR scraped_at IS NOT NULL AND try_cast(scraped_at AS TIMESTAMP) IS NULL
                THEN 'bad_time'
       END AS reason,
       given[list_position(names, 'product_id')] AS product_id,
       given[list_position(names, 'product_name')] AS product_name,
       given[list_position(names, 'category')] AS category,
       numbers[1] AS price,
       numbers[2] AS base_price,
       numbers[3] AS rating,
       try_cast(numbers[4] AS BIGINT) AS review_count,
       scraped_at,
       given[list_position(names, 'source')] AS source
FROM picked
