-- Compares every title with every name that shares a word with it.
WITH titles AS (
    SELECT title, len(words) AS size, unnest(words) AS word
    FROM (
        SELECT title, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words
        FROM (SELECT DISTINCT title FROM scraped_listings)
    )
), names AS (
    SELECT product_name, len(words) AS size, unnest(words) AS word
    FROM (
        SELECT product_name,
               list_distinct(regexp_extract_all(lower(product_name), '[\p{L}\p{Nd}]+')) AS words
        FROM (SELECT DISTINCT product_name FROM tracked_products)
    )
), compared AS (
    SELECT title, product_name, count(*) / (titles.size + names.size - count(*)) AS similarity
    FROM titles JOIN names USING (word)
    GROUP BY title, product_name, titles.size, names.size
), best AS (
    SELECT title, product_name AS matched_name, similarity
    FROM compared
    WHERE similarity >= 0.6
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY similarity DESC, product_name) = 1
)
SELECT DISTINCT asin, title, matched_name, similarity
FROM scraped_listings LEFT JOIN best USING (title)
