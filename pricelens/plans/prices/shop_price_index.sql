-- uses: positive_prices
WITH placed AS (
    SELECT *, count(*) OVER product AS n_shops, median(price::DOUBLE) OVER product AS market_price,
           rank() OVER (product ORDER BY price) AS place, count(*) OVER (product ORDER BY price) AS n_as_low
    FROM positive_prices
    WINDOW product AS (PARTITION BY run_date, manufacturer, title)
)
SELECT run_date, shop, count(*) AS n_products, count(*) FILTER (place = 1) AS n_cheapest,
       count(*) FILTER (n_as_low = 1) AS n_sole_cheapest, geomean(price / market_price) AS price_index
FROM placed
WHERE n_shops >= 2
GROUP BY ALL
