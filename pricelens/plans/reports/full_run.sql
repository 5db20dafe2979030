-- uses: collect_offers, lookup_sku, revenue_by_sku, extract_own_price
WITH prices AS (
    SELECT manufacturer, title,
           CASE offer.shop WHEN 'tango' THEN 'beta' WHEN 'lima' THEN 'gamma' ELSE offer.shop END AS shop,
           min(price) AS price, (min(price) * 100)::BIGINT AS cents, min(offer.shop) AS raw_shop
    FROM collect_offers offer
    GROUP BY ALL
), compared AS (
    SELECT manufacturer, title, min(cents) FILTER (shop = 'home') AS own,
           list_sort(list_distinct(list(cents)))[
               if(first(shop ORDER BY price NULLS LAST, raw_shop) = 'home', 2, 1)
           ] AS other
    FROM prices
    GROUP BY ALL
), products AS (
    SELECT DATE '2024-06-15' AS report_date, manufacturer, title,
           (row_number() OVER (
               PARTITION BY manufacturer ORDER BY revenue DESC NULLS LAST, title
           ))::INTEGER AS position,
           sku, revenue,
           (round_even((other - own) * 10000 / nullif(own, 0), 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS gap_pct
    FROM compared LEFT JOIN lookup_sku USING (title) LEFT JOIN revenue_by_sku USING (sku)
), shown AS (
    SELECT products.*, shop, price FROM products JOIN prices USING (manufacturer, title) WHERE shop != 'home'
    UNION ALL
    SELECT products.*, 'home', price
    FROM products LEFT JOIN extract_own_price ON url = 'https://home.example/' || sku
)
SELECT *, coalesce(price = min(price) OVER (PARTITION BY manufacturer, title), false) AS is_cheapest FROM shown
