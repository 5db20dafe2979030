-- uses: price_gap, shop_prices, lookup_sku, extract_own_price
WITH products AS (
    SELECT run_date, manufacturer, title, sku, own_price, price AS refreshed_price, gap_pct
    FROM price_gap
    LEFT JOIN lookup_sku USING (title)
    LEFT JOIN extract_own_price ON url = 'https://home.example/' || sku
    WHERE run_date = (SELECT max(run_date) FROM offer_log)
), prices AS (
    SELECT run_date, manufacturer, title, raw_shop, (price * 100)::BIGINT AS cents
    FROM shop_prices WHERE shop != 'home'
    UNION ALL SELECT run_date, manufacturer, title, 'home', (refreshed_price * 100)::BIGINT FROM products
), compared AS (
    SELECT run_date, manufacturer, title, min(cents) FILTER (raw_shop = 'home') AS own,
           list_sort(list_distinct(list(cents)))[
               if(first(raw_shop ORDER BY cents NULLS LAST, raw_shop) = 'home', 2, 1)
           ] AS other
    FROM prices
    GROUP BY ALL
)
SELECT manufacturer, title, sku, own_price AS logged_price, refreshed_price, gap_pct AS logged_gap_pct,
       (round_even((other - own) * 10000 / nullif(own, 0), 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS refreshed_gap_pct,
       CASE WHEN own_price IS NULL THEN if(refreshed_price IS NULL, 'unpriced', 'gained')
            WHEN refreshed_price IS NULL THEN 'erased'
            ELSE if(own_price = refreshed_price, 'same', 'changed') END AS outcome
FROM products JOIN compared USING (run_date, manufacturer, title)
