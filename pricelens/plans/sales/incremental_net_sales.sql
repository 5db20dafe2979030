-- uses: joined_lines
SELECT product_id, date_trunc('month', op_date)::DATE AS month_start, count(*) AS n_lines,
       coalesce(sum(sign * quantity), 0)::DECIMAL(28, 3) AS net_quantity,
       coalesce(sum(sign * amount), 0) AS net_revenue,
       max(posted_at) AS last_posted_at
FROM joined_lines
WHERE sign != 0 AND op_date IS NOT NULL
GROUP BY ALL
