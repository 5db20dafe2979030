-- uses: price_gap, attach_revenue
SELECT manufacturer,
       (row_number() OVER (PARTITION BY manufacturer ORDER BY revenue DESC, title))::INTEGER AS position,
       title, sku, revenue, own_price, cheapest_shop, min_price, gap_pct
FROM price_gap JOIN attach_revenue USING (run_date, manufacturer, title)
WHERE own_price > min_price AND revenue > 0
QUALIFY position <= 10
