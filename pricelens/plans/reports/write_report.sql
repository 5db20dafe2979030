-- uses: price_comparison
SELECT report_date, manufacturer, count(DISTINCT title)::INTEGER AS n_products, count(*) AS n_rows
FROM price_comparison
GROUP BY ALL
