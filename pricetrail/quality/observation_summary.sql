SELECT count(*) AS record_count,
       min(price) AS min_price,
       max(price) AS max_price,
       printf(
           '$%.2f - $%.2f',
           round_even(round(min(price) * 100, 8), 0) / 100,
           round_even(round(max(price) * 100, 8), 0) / 100
       ) AS price_range
FROM @staged_observations
