-- uses: shop_prices, manufacturer_runs
WITH offered AS (
    SELECT * FROM shop_prices WHERE price IS NOT NULL
), old AS (
    SELECT next_date AS run_date, manufacturer, title, shop, price
    FROM offered JOIN manufacturer_runs USING (manufacturer, run_date)
)
SELECT run_date, manufacturer, shop,
       count(*) FILTER (old.price IS NOT NULL AND offered.price IS NOT NULL) AS n_kept,
       count(*) FILTER (old.price IS NULL) AS n_added,
       count(*) FILTER (offered.price IS NULL) AS n_dropped
FROM offered
FULL JOIN old USING (run_date, manufacturer, title, shop)
JOIN manufacturer_runs USING (manufacturer, run_date)
WHERE previous_date IS NOT NULL
GROUP BY ALL
