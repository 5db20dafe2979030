-- uses: split_lines
SELECT product_id, product_name, sku,
       (sum(sold_qty) - sum(returned_qty))::DECIMAL(28, 3) AS net_quantity,
       sum(sold_amount) - sum(returned_amount) AS net_revenue
FROM split_lines
WHERE this_year
GROUP BY ALL
ORDER BY net_revenue DESC NULLS LAST, product_id
