-- uses: price_gap
SELECT manufacturer, title, run_date, own_price, cheapest_shop, ref_price, gap_pct
FROM price_gap
QUALIFY run_date = max(run_date) OVER (PARTITION BY manufacturer, title)
