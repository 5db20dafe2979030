-- uses: joined_lines
SELECT *,
       sum(day_revenue) OVER (PARTITION BY product_id, year(sales_day) ORDER BY sales_day) AS ytd_revenue,
       sum(day_revenue) OVER (
           PARTITION BY product_id ORDER BY sales_day RANGE INTERVAL 27 DAYS PRECEDING
       ) AS revenue_28d
FROM (
    SELECT product_id, op_date::DATE AS sales_day, coalesce(sum(sign * amount), 0) AS day_revenue
    FROM joined_lines
    WHERE sign != 0 AND op_date IS NOT NULL
    GROUP BY ALL
)
