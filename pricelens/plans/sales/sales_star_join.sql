-- uses: joined_lines
SELECT operation_id, op_type_id, partner_id, op_date, product_id, product_name, sku, quantity, unit_price
FROM joined_lines
WHERE this_year
