-- uses: all_fetches, listing_frontier, all_listing_products, route_offers, collect_offers, lookup_sku
WITH needed AS (
    SELECT 'listing' AS kind, url AS page_key FROM listing_frontier
    UNION SELECT 'offer', url FROM all_listing_products
    UNION SELECT 'search', title FROM collect_offers
    UNION SELECT 'shop', price_url FROM route_offers
    UNION SELECT 'shop', 'https://home.example/search?q=' || title FROM collect_offers WHERE origin = 'own_search'
    UNION SELECT 'shop', 'https://home.example/' || sku FROM collect_offers JOIN lookup_sku USING (title)
)
SELECT kind, page_key AS target, count(DISTINCT fetch_id) AS n_failed
FROM needed LEFT JOIN all_fetches USING (kind, page_key)
WHERE page_key IS NOT NULL
GROUP BY ALL
HAVING count(body) = 0
