-- uses: listing_frontier, extract_products, attach_pages, extract_offers, parse_offer_prices, collect_offers
SELECT 'missing_listing_page' AS reason, url, 0 AS pos, NULL::VARCHAR AS raw
FROM listing_frontier WHERE NOT stored
UNION SELECT 'cell_without_link', page_url, pos, title
FROM extract_products WHERE url IS NULL AND page_url IN (SELECT url FROM listing_frontier)
UNION SELECT 'missing_offer_page', url, 0, NULL FROM attach_pages WHERE n_offers IS NULL
UNION SELECT 'no_offers', url, 0, NULL FROM attach_pages WHERE n_offers = 0
UNION SELECT if(offer.shop IS NULL, 'no_shop', 'bad_price'), url, offer_pos, price_text
FROM extract_offers offer JOIN parse_offer_prices USING (url, offer_pos)
WHERE url IN (SELECT url FROM attach_pages)
  AND (offer.shop IS NULL OR (offer.shop != 'home' AND listed_price IS NULL))
UNION SELECT 'no_own_price', url, offer_pos, NULL FROM collect_offers WHERE shop = 'home' AND price IS NULL
