-- The lowest price above zero per run, product and renamed shop.
-- uses: alias_shops
SELECT run_date, manufacturer, title, shop, min(price) AS price FROM alias_shops WHERE price > 0 GROUP BY ALL
