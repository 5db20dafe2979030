-- uses: extract_offers, parse_offer_prices
SELECT url, offer_pos, price_text, listed_price
FROM extract_offers JOIN parse_offer_prices USING (url, offer_pos)
