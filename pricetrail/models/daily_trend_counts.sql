SELECT price_date, category,
       count(*) FILTER (price_trend = 'PRICE_DROP') AS drops,
       count(*) FILTER (price_trend = 'PRICE_INCREASE') AS increases,
       count(*) FILTER (price_trend = 'NO_CHANGE') AS unchanged,
       -avg(price_change) FILTER (price_trend = 'PRICE_DROP') AS avg_drop
FROM @daily_history
GROUP BY ALL
