-- uses: sales_by_revenue
SELECT product_id, product_name, sku, net_revenue FROM sales_by_revenue
