-- uses: joined_lines, price_gap, lookup_sku
WITH sku_gaps AS (
    SELECT sku, run_date, min(gap_pct) AS gap
    FROM price_gap JOIN lookup_sku USING (title)
    WHERE gap_pct IS NOT NULL
    GROUP BY ALL
)
SELECT line.sku, CASE sign(gap) WHEN -1 THEN 'undercut' WHEN 0 THEN 'level' ELSE 'cheapest' END AS standing,
       count(*) AS n_lines, coalesce(sum(quantity), 0)::DECIMAL(28, 3) AS sold_qty,
       coalesce(sum(amount), 0) AS sold_amount
FROM joined_lines line ASOF JOIN sku_gaps ON sku_gaps.sku = line.sku AND op_date::DATE >= run_date
WHERE kind = 'sale' AND op_date::DATE - run_date <= 13
GROUP BY ALL
