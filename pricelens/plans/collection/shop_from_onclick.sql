-- uses: offer_links
SELECT url, offer_pos, nullif(regexp_extract(link, 'onclick="([^"]*)"', 1), '') AS onclick,
       nullif(regexp_extract(onclick, 'clickShop\(''(.*)''\)', 1), '') AS shop
FROM offer_links
