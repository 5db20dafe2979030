-- uses: shop_prices
WITH unmatched AS (
    SELECT manufacturer, title, count(*)::INTEGER AS n_shops, min(price) AS min_price,
           median(price::DECIMAL(13, 3)) AS median_price
    FROM shop_prices
    WHERE price IS NOT NULL AND run_date = (SELECT max(run_date) FROM offer_log)
    GROUP BY ALL
    HAVING count(*) >= 2 AND NOT bool_or(shop = 'home')
), last_own AS (
    SELECT manufacturer, title, max(run_date) AS last_own_date, arg_max(price, run_date) AS last_own_price
    FROM shop_prices
    WHERE price IS NOT NULL AND shop = 'home'
    GROUP BY ALL
)
SELECT * FROM unmatched LEFT JOIN last_own USING (manufacturer, title)
