SELECT term_id, page_no, search_term,
       'https://shop.example/s?k=' || replace(search_term, ' ', '+') || '&page=' || page_no AS url
FROM (
    SELECT *, CAST(unnest(generate_series(1, coalesce(max_pages, 3))) AS INTEGER) AS page_no
    FROM search_terms
    WHERE search_term IS NOT NULL
)
