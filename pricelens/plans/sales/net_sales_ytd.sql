-- uses: sales_by_revenue
SELECT *, row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, product_id) AS position
FROM sales_by_revenue
