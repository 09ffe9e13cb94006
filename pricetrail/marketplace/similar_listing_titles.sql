-- Compares every listing with every other that shares a word with it.
WITH latest AS (
    SELECT asin, first(title ORDER BY scraped_at DESC, title) AS title
    FROM @usable_listings
    GROUP BY ALL
), members AS (
    SELECT asin, len(words) AS size, unnest(words) AS word
    FROM (
        SELECT asin, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words
        FROM latest
    )
)
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a JOIN members AS b ON a.word = b.word AND a.asin < b.asin
GROUP BY a.asin, b.asin, a.size, b.size
HAVING similarity >= 0.8
