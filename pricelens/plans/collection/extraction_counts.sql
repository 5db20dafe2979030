-- uses: current_markup, extract_products, extract_offers
SELECT kind, page_key AS url,
       if(kind = 'listing',
          (SELECT count(*) FROM extract_products WHERE page_url = page_key),
          (SELECT count(*) FROM extract_offers offer WHERE offer.url = page_key))::INTEGER AS n
FROM current_markup
WHERE kind IN ('listing', 'offer')
