-- uses: all_listing_products, extraction_counts
SELECT product.*, n AS n_offers
FROM all_listing_products product
LEFT JOIN extraction_counts counted ON counted.url = product.url AND kind = 'offer'
