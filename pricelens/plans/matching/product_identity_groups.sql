-- uses: lookup_sku
WITH RECURSIVE listings AS (
    SELECT DISTINCT title, url, sku FROM offer_log LEFT JOIN lookup_sku USING (title)
), links AS (
    SELECT a.url, b.url AS other FROM listings a JOIN listings b USING (title) WHERE title != ''
    UNION SELECT a.url, b.url FROM listings a JOIN listings b USING (sku)
), reached AS (
    SELECT url AS origin, url FROM listings
    UNION SELECT origin, other FROM reached JOIN links USING (url)
)
SELECT title, url, group_url, count(*) OVER (PARTITION BY group_url) AS n_listings
FROM listings JOIN (SELECT url, min(origin) AS group_url FROM reached GROUP BY url) USING (url)
