-- uses: price_gap
SELECT run_date, manufacturer, title, min_price, next_price FROM price_gap
