SELECT run_date, manufacturer, title, shop AS raw_shop,
       CASE shop WHEN 'tango' THEN 'beta' WHEN 'lima' THEN 'gamma' ELSE shop END AS shop, price
FROM offer_log
