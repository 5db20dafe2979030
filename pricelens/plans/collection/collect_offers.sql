-- uses: route_offers, resolve_own_offers, fill_missing_own_offers
SELECT * EXCLUDE (price_url) FROM route_offers WHERE shop != 'home'
UNION ALL SELECT * FROM resolve_own_offers
UNION ALL SELECT * FROM fill_missing_own_offers
