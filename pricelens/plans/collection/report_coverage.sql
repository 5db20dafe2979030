-- uses: listing_frontier, all_listing_products, collect_offers, lookup_sku
WITH pages AS (
    SELECT manufacturer, count(*) AS n_pages, count(*) FILTER (stored) AS n_pages_stored
    FROM listing_frontier
    GROUP BY ALL
)
SELECT manufacturer, n_pages, n_pages_stored,
       count(DISTINCT title) AS n_listed,
       count(DISTINCT title) FILTER (shop IS NOT NULL) AS n_reported,
       count(DISTINCT title) FILTER (shop = 'home' AND price IS NOT NULL) AS n_own_priced,
       count(DISTINCT title) FILTER (shop != 'home' AND price IS NOT NULL) AS n_rival_priced,
       count(DISTINCT title) FILTER (shop IS NOT NULL AND sku IS NOT NULL) AS n_with_sku
FROM pages
LEFT JOIN all_listing_products USING (manufacturer)
LEFT JOIN collect_offers USING (manufacturer, title)
LEFT JOIN lookup_sku USING (title)
GROUP BY ALL
