-- uses: sales_by_revenue
SELECT product_id, net_revenue, try_cast(trunc(net_revenue) AS BIGINT) AS revenue FROM sales_by_revenue
