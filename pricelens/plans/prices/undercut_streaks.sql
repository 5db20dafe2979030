-- uses: price_gap, manufacturer_runs
SELECT manufacturer, title, min(run_date) AS start_date, max(run_date) AS end_date,
       count(*)::INTEGER AS n_runs, min(gap_pct) AS worst_gap_pct, bool_or(next_date IS NULL) AS ongoing
FROM (
    SELECT *, run_no - row_number() OVER (PARTITION BY manufacturer, title ORDER BY run_date) AS streak
    FROM price_gap JOIN manufacturer_runs USING (manufacturer, run_date)
    WHERE own_price > min_price
)
GROUP BY manufacturer, title, streak
