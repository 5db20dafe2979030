-- uses: lookup_sku
SELECT DISTINCT manufacturer, title,
       'https://compare.example/search/' || manufacturer || '.html?' AS listing_url,
       'https://home.example/search?q=' || title AS search_url,
       'https://home.example/' || sku AS sku_url
FROM offer_log LEFT JOIN lookup_sku USING (title)
