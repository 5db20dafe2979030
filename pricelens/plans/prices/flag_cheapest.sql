-- uses: shop_prices
SELECT run_date, manufacturer, title, shop, price,
       coalesce(price = min(price) OVER product, false) AS is_cheapest,
       if(price IS NULL, NULL, dense_rank() OVER (product ORDER BY price NULLS LAST))::INTEGER AS price_rank,
       price - min(price) OVER product AS above_min
FROM shop_prices
WINDOW product AS (PARTITION BY run_date, manufacturer, title)
