SELECT * FROM sale_operations WHERE op_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-15'
