-- uses: sales_by_revenue
SELECT sku, count(*) AS n_products, sum(net_revenue) AS net_revenue,
       try_cast(trunc(sum(net_revenue)) AS BIGINT) AS revenue
FROM sales_by_revenue
WHERE sku IS NOT NULL
GROUP BY sku
