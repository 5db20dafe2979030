SELECT CASE WHEN operation.operation_id IS NULL THEN 'no_operation'
            WHEN product.product_id IS NULL THEN 'no_product'
            WHEN op_type.op_type_id IS NULL THEN 'no_type'
            WHEN partner.partner_id IS NULL THEN 'no_partner'
            WHEN op_date IS NULL THEN 'no_date'
            WHEN op_date NOT BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-15' THEN 'out_of_period'
            ELSE 'counted' END AS reason,
       count(*) AS n_lines,
       coalesce(sum(quantity::DECIMAL(24, 3) * unit_price), 0) AS amount
FROM operation_lines line
LEFT JOIN sale_operations operation ON operation.operation_id = line.operation_id
LEFT JOIN product_catalog product ON product.product_id = line.product_id
LEFT JOIN operation_types op_type ON op_type.op_type_id = operation.op_type_id
LEFT JOIN partners partner ON partner.partner_id = operation.partner_id
GROUP BY ALL
