-- uses: price_comparison, order_report_columns
SELECT format('price_report_{} {}.csv', manufacturer, report_date) AS file_name, position,
       ['title', 'SKU', 'Revenue', 'Change (%)'] || shops AS header,
       [title, coalesce(sku, 'Not found'), coalesce(revenue || ' €', ''), coalesce(gap_pct::DOUBLE || '%', '')]
           || [coalesce(prices[name]::VARCHAR, '') FOR name IN shops] AS cells,
       [name FOR name IN shops IF list_contains(flagged, name)] AS cheapest
FROM (
    SELECT report_date, manufacturer, title, position, sku, revenue, gap_pct,
           map_from_entries(list((shop, price))) AS prices, list(shop) FILTER (is_cheapest) AS flagged
    FROM price_comparison
    GROUP BY ALL
)
JOIN order_report_columns USING (report_date, manufacturer)
