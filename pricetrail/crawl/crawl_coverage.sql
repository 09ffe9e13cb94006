WITH asked AS (
    SELECT url, count(*) AS requests FROM @search_request_urls GROUP BY ALL
), fetched AS (
    SELECT url, count(*) AS fetches, count(html) AS successes,
           max(fetched_at) FILTER (html IS NOT NULL) AS last_success_at
    FROM search_pages
    GROUP BY ALL
)
SELECT url,
       CASE WHEN requests IS NULL THEN 'unrequested'
            WHEN fetches IS NULL THEN 'missing'
            WHEN successes = 0 THEN 'failed'
            ELSE 'fetched'
       END AS status,
       coalesce(requests, 0) AS request_count,
       coalesce(fetches, 0) AS fetch_count,
       coalesce(fetches - successes, 0) AS failed_count,
       last_success_at
FROM asked FULL JOIN fetched USING (url)
