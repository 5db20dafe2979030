-- The true numbers that the buyer sketches estimate.
-- uses: joined_lines
SELECT product_id, sales_year, count(*) AS n_lines, count(DISTINCT partner_id) AS n_buyers
FROM (
    SELECT *, unnest([strftime(op_date, '%Y'), 'all']) AS sales_year
    FROM joined_lines
    WHERE kind = 'sale' AND op_date IS NOT NULL
)
GROUP BY ALL
