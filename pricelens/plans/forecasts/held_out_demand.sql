-- What each product sold in the 28 days from the forecast's cut-off and in the 28 days before it.
-- uses: joined_lines
SELECT product_id,
       sum(if(op_date >= '2024-05-13' AND op_date < '2024-06-10', quantity, 0))::DECIMAL(28, 3) AS actual_qty,
       sum(if(op_date >= '2024-04-15' AND op_date < '2024-05-13', quantity, 0))::DECIMAL(28, 3) AS baseline_qty
FROM joined_lines
WHERE kind = 'sale' AND quantity > 0
GROUP BY ALL
HAVING min(op_date) < '2024-05-13'
