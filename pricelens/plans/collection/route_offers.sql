-- uses: all_listing_products, parse_offer_prices
SELECT manufacturer, page, pos, title, url, offer_pos, shop,
       if(shop = 'home', NULL, listed_price) AS price,
       if(shop = 'home', 'own_page', 'listed') AS origin,
       if(shop = 'home', href, NULL) AS price_url
FROM all_listing_products JOIN parse_offer_prices USING (url)
WHERE shop = 'home' OR (shop IS NOT NULL AND listed_price IS NOT NULL)
