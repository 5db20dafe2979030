-- uses: price_gap
SELECT run_date, manufacturer, title, cheapest_shop, min_price FROM price_gap
