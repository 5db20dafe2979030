-- uses: lookup_sku
SELECT title, sku FROM lookup_sku WHERE sku IS NOT NULL
