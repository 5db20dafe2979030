-- uses: parse_offer_prices, extract_own_price
SELECT offer.url, offer_pos, href, listed_price, price AS page_price, listed_price - price AS difference
FROM parse_offer_prices offer JOIN extract_own_price own ON own.url = href
WHERE shop = 'home' AND listed_price != price
