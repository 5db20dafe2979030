-- uses: price_comparison
SELECT report_date, manufacturer,
       list(shop ORDER BY list_position(['home', 'bravo', 'beta', 'gamma', 'alpha'], shop) NULLS LAST, shop) AS shops
FROM (SELECT DISTINCT report_date, manufacturer, shop FROM price_comparison)
GROUP BY ALL
