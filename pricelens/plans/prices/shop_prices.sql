-- The lowest price per run, product and renamed shop, null where the shop gave none.
-- uses: alias_shops
SELECT run_date, manufacturer, title, shop, min(price) AS price, min(raw_shop) AS raw_shop
FROM alias_shops
GROUP BY ALL
