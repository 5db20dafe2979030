-- uses: split_lines
SELECT operation_id, product_id, sku, partner_id, op_date, kind,
       sold_qty, returned_qty, sold_amount, returned_amount
FROM split_lines
WHERE this_year
