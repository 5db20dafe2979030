-- uses: collect_offers
SELECT manufacturer, title, url, shop, price, seen_at, max(seen_at) OVER () AS logged_at, DATE '2024-06-15' AS run_date
FROM collect_offers
JOIN (SELECT url, max(fetched_at) AS seen_at FROM offer_pages WHERE html IS NOT NULL GROUP BY url) USING (url)
