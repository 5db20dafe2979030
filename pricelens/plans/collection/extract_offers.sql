-- uses: offer_links, shop_from_onclick
SELECT url, offer_pos, shop, regexp_replace(link, '<[^>]*>', '', 'g') AS price_text,
       CASE WHEN target LIKE '//%' THEN regexp_extract(url, '^\w+:') || target
            WHEN target LIKE '/%' THEN regexp_extract(url, '^\w+://[^/]+') || target
            ELSE target END AS href
FROM (SELECT *, nullif(regexp_extract(link, 'href="([^"]*)"', 1), '') AS target FROM offer_links)
JOIN shop_from_onclick USING (url, offer_pos)
