WITH RECURSIVE titled AS (
    SELECT asin, first(title ORDER BY scraped_at DESC, title) AS title
    FROM @usable_listings
    GROUP BY ALL
), links AS (
    SELECT unnest([asin_a, asin_b]) AS near, unnest([asin_b, asin_a]) AS far
    FROM @similar_listing_titles
), reached(asin, other) AS (
    SELECT asin, asin FROM titled
    UNION
    SELECT asin, far FROM reached JOIN links ON near = other
)
SELECT *, count(*) OVER (PARTITION BY group_asin) AS group_size
FROM (
    SELECT asin, title, min(other) AS group_asin FROM titled JOIN reached USING (asin) GROUP BY ALL
)
