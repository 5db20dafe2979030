-- The gap is one division of whole cents, so a true half is exact and rounds to even.
-- uses: shop_prices
WITH products AS (
    SELECT run_date, manufacturer, title,
           min(price) FILTER (shop = 'home') AS own_price,
           first(shop ORDER BY price, raw_shop) FILTER (price IS NOT NULL) AS cheapest_shop,
           min(price) AS min_price,
           list_sort(list_distinct(list(price)))[2] AS next_price
    FROM shop_prices
    GROUP BY ALL
)
SELECT *, if(cheapest_shop = 'home', next_price, min_price) AS ref_price,
       (round_even(((ref_price - own_price) * 100)::BIGINT * 10000 / nullif((own_price * 100)::BIGINT, 0), 0)::BIGINT
        * 0.01)::DECIMAL(18, 2) AS gap_pct
FROM products
