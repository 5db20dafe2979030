-- uses: joined_lines
WITH members AS (
    SELECT *, unnest(['product', 'partner', 'type', 'all']) AS breakdown,
           unnest([product_id, partner_id, op_type_id, 0]) AS member_id
    FROM joined_lines
    WHERE this_year AND sign != 0
)
SELECT breakdown, member_id, sales_month, count(DISTINCT operation_id) AS n_operations,
       coalesce(sum(sign * quantity), 0)::DECIMAL(28, 3) AS net_quantity,
       coalesce(sum(sign * amount), 0) AS net_revenue
FROM (SELECT *, unnest([strftime(op_date, '%Y-%m'), 'all']) AS sales_month FROM members)
GROUP BY ALL
