SELECT run_date, manufacturer, title,
       CASE offer.shop WHEN 'tango' THEN 'beta' WHEN 'lima' THEN 'gamma' ELSE offer.shop END AS shop,
       count(*) AS n, count(DISTINCT url) AS n_urls, count(DISTINCT offer.shop) AS n_raw_shops,
       count(DISTINCT price) AS n_prices, min(price) AS min_price, max(price) AS max_price
FROM offer_log offer
GROUP BY ALL
HAVING count(*) > 1
