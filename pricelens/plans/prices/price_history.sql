-- uses: shop_prices
WITH spells AS (
    SELECT manufacturer, title, shop, price, min(run_date) AS valid_from, max(run_date) AS last_seen,
           count(*)::INTEGER AS n_runs
    FROM (
        SELECT *, row_number() OVER (PARTITION BY manufacturer, title, shop ORDER BY run_date)
                  - row_number() OVER (PARTITION BY manufacturer, title, shop, price ORDER BY run_date) AS spell
        FROM shop_prices
        WHERE price IS NOT NULL
    )
    GROUP BY manufacturer, title, shop, price, spell
)
SELECT manufacturer, title, shop, valid_from,
       lead(valid_from) OVER (PARTITION BY manufacturer, title, shop ORDER BY valid_from) AS valid_to,
       last_seen, price, n_runs
FROM spells
