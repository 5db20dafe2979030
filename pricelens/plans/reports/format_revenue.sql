-- uses: revenue_by_sku
SELECT sku, revenue, coalesce(revenue || ' €', '') AS revenue_text FROM revenue_by_sku
