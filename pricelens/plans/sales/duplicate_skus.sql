-- uses: sales_by_revenue
SELECT sku, count(*) AS n, list(product_id ORDER BY product_id) AS product_ids,
       count(DISTINCT product_name) AS n_names,
       count(*) FILTER (product_id IN (SELECT product_id FROM sales_by_revenue)) AS n_traded
FROM product_catalog
WHERE sku IS NOT NULL
GROUP BY sku
HAVING count(*) > 1
