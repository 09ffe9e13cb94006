WITH days AS (
    SELECT source, product_id, price_date,
           min(price) AS low,
           min(base_price) FILTER (price < base_price) AS base
    FROM @offers
    GROUP BY ALL
), claims AS (
    SELECT days.source, base IS NOT NULL AS is_claim,
           bool_and(low < past.price) FILTER (days.price_date - past.price_date <= 30) AS is_real,
           bool_and(past.price < base) AS is_unfounded
    FROM days
    LEFT JOIN @offers AS past
        ON past.product_id = days.product_id
        AND past.source IS NOT DISTINCT FROM days.source
        AND past.price_date < days.price_date
    GROUP BY days.source, days.product_id, days.price_date, base
)
SELECT source,
       count(*) FILTER (is_claim) AS claims,
       count(*) FILTER (is_claim AND is_real IS NULL) AS unjudged_claims,
       count(*) FILTER (is_claim AND is_real) AS real_reductions,
       count(*) FILTER (is_unfounded) AS unfounded_base_prices
FROM claims
GROUP BY ALL
