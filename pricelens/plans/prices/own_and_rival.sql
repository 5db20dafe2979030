-- The own and the lowest other positive price per run and product.
-- uses: positive_prices
SELECT run_date, manufacturer, title,
       min(price) FILTER (shop = 'home') AS own_price, min(price) FILTER (shop != 'home') AS rival_price
FROM positive_prices
GROUP BY ALL
