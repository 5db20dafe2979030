SELECT DISTINCT manufacturer, title, url, shop, price, run_date, seen_at FROM offer_log
