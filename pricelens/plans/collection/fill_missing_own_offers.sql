-- uses: all_listing_products, extract_offers, extract_own_price
SELECT product.*, 0 AS offer_pos, 'home' AS shop, price, 'own_search' AS origin
FROM all_listing_products product
LEFT JOIN extract_own_price own ON own.url = 'https://home.example/search?q=' || title
WHERE product.url IN (SELECT url FROM extract_offers)
  AND product.url NOT IN (SELECT url FROM extract_offers WHERE shop = 'home')
