-- uses: price_gap
SELECT run_date, manufacturer, title, own_price, ref_price, gap_pct, revision
FROM price_gap
JOIN (
    SELECT run_date, manufacturer, if(max(logged_at)::DATE > run_date, 2, 1) AS revision
    FROM offer_log
    GROUP BY run_date, manufacturer
) USING (run_date, manufacturer)
