-- uses: manufacturer_seeds, listing_page_count
SELECT manufacturer, page::INTEGER AS page, first_url || if(page > 1, 'page=' || page, '') AS url, page_count,
       first_url || if(page > 1, 'page=' || page, '') IN (SELECT url FROM listing_page_count) AS stored
FROM (
    SELECT manufacturer, url AS first_url, coalesce(page_count, 1) AS page_count,
           unnest(generate_series(1, coalesce(page_count, 1))) AS page
    FROM manufacturer_seeds LEFT JOIN listing_page_count USING (url)
)
