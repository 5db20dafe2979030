-- uses: shop_prices
SELECT *, if(price > median_price, 'high', 'low') AS side
FROM (
    SELECT run_date, manufacturer, title, shop, price,
           median(price::DECIMAL(13, 3)) OVER product AS median_price,
           (count(*) OVER product)::INTEGER AS n_shops
    FROM shop_prices
    WHERE price IS NOT NULL
    WINDOW product AS (PARTITION BY run_date, manufacturer, title)
)
WHERE n_shops >= 3 AND median_price > 0 AND (price > 3 * median_price OR 3 * price < median_price)
