-- The joined lines with their quantity and amount split into sold and returned.
-- uses: joined_lines
SELECT *,
       if(kind = 'sale', quantity, 0) AS sold_qty, if(kind = 'return', quantity, 0) AS returned_qty,
       if(kind = 'sale', amount, 0) AS sold_amount, if(kind = 'return', amount, 0) AS returned_amount
FROM joined_lines
