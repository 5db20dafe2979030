-- uses: match_titles, lookup_sku
SELECT title, searched.sku AS search_sku, matched.sku AS matched_sku,
       CASE WHEN searched.sku IS NULL THEN if(matched.sku IS NULL, 'neither', 'match_only')
            WHEN matched.sku IS NULL THEN 'search_only'
            ELSE if(searched.sku = matched.sku, 'agree', 'differ') END AS verdict,
       EXISTS (SELECT 1 FROM product_catalog product WHERE product.sku = searched.sku) AS in_catalog,
       count(searched.sku) OVER (PARTITION BY searched.sku) AS n_titles
FROM match_titles matched LEFT JOIN lookup_sku searched USING (title)
