-- uses: net_sales_ytd
SELECT product_id, net_revenue, position, running / whole AS cumulative_share,
       CASE WHEN (running - net_revenue) * 100 < whole * 80 THEN 'A'
            WHEN (running - net_revenue) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(net_revenue) OVER (ORDER BY position) AS running, sum(net_revenue) OVER () AS whole
    FROM net_sales_ytd
    WHERE net_revenue > 0
)
