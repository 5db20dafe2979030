-- uses: backfill_reports, shop_prices, extract_own_price
WITH products AS (
    SELECT * EXCLUDE (own_price, cheapest_shop)
    FROM backfill_reports
    WHERE report_date = (SELECT max(run_date) FROM offer_log)
), shown AS (
    SELECT products.*, shop, price
    FROM products JOIN shop_prices USING (manufacturer, title)
    WHERE run_date = report_date AND shop != 'home' AND price IS NOT NULL
    UNION ALL
    SELECT products.*, 'home', price
    FROM products LEFT JOIN extract_own_price ON url = 'https://home.example/' || sku
)
SELECT *, coalesce(price = min(price) OVER (PARTITION BY manufacturer, title), false) AS is_cheapest FROM shown
