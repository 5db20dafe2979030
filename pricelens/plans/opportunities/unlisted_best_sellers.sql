-- uses: revenue_by_sku, lookup_sku
SELECT sku, revenue, last_listed, row_number() OVER (ORDER BY revenue DESC, sku) AS position
FROM revenue_by_sku
LEFT JOIN (
    SELECT sku, max(run_date) AS last_listed FROM offer_log JOIN lookup_sku USING (title) GROUP BY sku
) USING (sku)
WHERE revenue > 0 AND (last_listed IS NULL OR last_listed < (SELECT max(run_date) FROM offer_log))
