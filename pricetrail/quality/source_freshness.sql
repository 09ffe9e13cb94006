WITH dated AS (
    SELECT *, CAST(scraped_at AS DATE) AS day, max(day) OVER () AS today FROM @staged_observations
)
SELECT source,
       count(*) AS observation_count,
       min(scraped_at) AS first_seen,
       max(scraped_at) AS last_seen,
       CAST(max(today) - min(day) + 1 - count(DISTINCT day) AS INTEGER) AS silent_days,
       CAST(max(today) - max(day) AS INTEGER) AS days_behind
FROM dated
GROUP BY source
