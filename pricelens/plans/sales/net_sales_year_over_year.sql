-- uses: split_lines, sales_by_revenue
WITH prior_year AS (
    SELECT product_id, (sum(sold_qty) - sum(returned_qty))::DECIMAL(28, 3) AS prior_quantity,
           sum(sold_amount) - sum(returned_amount) AS prior_revenue
    FROM split_lines
    WHERE op_date BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-06-15'
    GROUP BY ALL
)
SELECT product_id, product.sku, net_quantity, net_revenue, prior_quantity, prior_revenue,
       if(prior_revenue > 0, (net_revenue - prior_revenue) / prior_revenue, NULL) AS growth
FROM sales_by_revenue FULL JOIN prior_year USING (product_id) JOIN product_catalog product USING (product_id)
