WITH ratios AS (
    SELECT category, price_date, price / geomean_of_week AS ratio
    FROM (
        SELECT *, exp(avg(ln(price)) OVER week) AS geomean_of_week
        FROM (
            SELECT category, product_id, source, price_date, exp(avg(ln(price))) AS price
            FROM @offers
            GROUP BY ALL
        )
        WINDOW week AS (PARTITION BY category, product_id, source, yearweek(price_date))
        QUALIFY count(*) OVER week > 1
    )
)
SELECT category,
       CAST(isodow(price_date) AS INTEGER) AS weekday,
       count(*) AS compared_prices,
       100 * (exp(avg(ln(ratio))) - 1) AS effect_pct
FROM ratios
GROUP BY ALL
