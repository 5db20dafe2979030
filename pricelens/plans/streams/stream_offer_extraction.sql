-- uses: parse_offer_prices, offer_links
SELECT url, offer_pos, fetch_id, shop, href, listed_price
FROM parse_offer_prices JOIN offer_links USING (url, offer_pos)
WHERE shop = 'home' OR (shop IS NOT NULL AND listed_price IS NOT NULL)
