-- uses: sales_by_revenue, joined_lines
SELECT product_id, sku, n_lines, net_quantity, net_revenue
FROM sales_by_revenue
JOIN (SELECT product_id, count(*) AS n_lines FROM joined_lines WHERE this_year GROUP BY ALL) USING (product_id)
