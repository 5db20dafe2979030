-- uses: listing_frontier, extract_products
SELECT manufacturer, page, pos, title, cell.url
FROM listing_frontier frontier JOIN extract_products cell ON cell.page_url = frontier.url
WHERE cell.url IS NOT NULL
