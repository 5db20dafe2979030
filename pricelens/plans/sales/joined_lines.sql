-- The lines of all dates whose four references exist, with the kind and sign of their operation's type.
SELECT operation_id, op_type_id, partner_id, op_date, posted_at, product_id, product_name, sku,
       quantity, unit_price, (quantity::DECIMAL(24, 3) * unit_price)::DECIMAL(29, 7) AS amount,
       CASE WHEN op_type_id IN (50, 45, 61, 67, 68) THEN 'sale'
            WHEN op_type_id IN (64, 73) THEN 'return'
            ELSE 'other' END AS kind,
       CASE kind WHEN 'sale' THEN 1 WHEN 'return' THEN -1 ELSE 0 END::TINYINT AS sign,
       op_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-15' AS this_year
FROM operation_lines
JOIN product_catalog USING (product_id)
JOIN sale_operations USING (operation_id)
JOIN operation_types USING (op_type_id)
JOIN partners USING (partner_id)
