SELECT run_date, manufacturer, title, shop, count(*) AS n FROM offer_log GROUP BY ALL HAVING count(*) > 1
