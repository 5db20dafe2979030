-- uses: lookup_sku
SELECT DISTINCT title, sku, coalesce(sku, 'Not found') AS sku_text
FROM offer_log LEFT JOIN lookup_sku USING (title)
