-- uses: route_offers, extract_own_price
SELECT manufacturer, page, pos, title, offer.url, offer_pos, shop, own.price, origin
FROM route_offers offer LEFT JOIN extract_own_price own ON own.url = price_url
WHERE shop = 'home'
