-- uses: classify_sales_lines
SELECT *, if(sold_qty > 0, returned_qty / sold_qty, NULL) AS return_rate
FROM (
    SELECT product_id, coalesce(sum(sold_qty), 0)::DECIMAL(28, 3) AS sold_qty,
           coalesce(sum(returned_qty), 0)::DECIMAL(28, 3) AS returned_qty,
           coalesce(sum(returned_amount), 0) AS returned_amount,
           count(DISTINCT partner_id) FILTER (kind = 'return') AS n_returning_partners
    FROM classify_sales_lines
    GROUP BY ALL
    HAVING bool_or(kind = 'return')
)
