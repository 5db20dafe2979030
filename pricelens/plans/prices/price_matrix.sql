-- uses: shop_prices
SELECT run_date, manufacturer, title,
       min(price) FILTER (shop = 'home') AS home, min(price) FILTER (shop = 'bravo') AS bravo,
       min(price) FILTER (shop = 'beta') AS beta, min(price) FILTER (shop = 'gamma') AS gamma,
       min(price) FILTER (shop = 'alpha') AS alpha,
       coalesce(list({'shop': shop, 'price': price} ORDER BY shop) FILTER (
           price IS NOT NULL AND shop NOT IN ('home', 'bravo', 'beta', 'gamma', 'alpha')
       ), []) AS other_prices
FROM shop_prices
GROUP BY ALL
