-- The four page tables as one, with each body as bytes.
SELECT 'listing' AS kind, url AS page_key, fetch_id, fetched_at, encode(html) AS body FROM listing_pages
UNION ALL SELECT 'offer', url, fetch_id, fetched_at, encode(html) FROM offer_pages
UNION ALL SELECT 'shop', url, fetch_id, fetched_at, html FROM shop_pages
UNION ALL SELECT 'search', title, fetch_id, fetched_at, encode(html) FROM search_pages
