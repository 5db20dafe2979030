-- uses: parse_offer_prices
SELECT CASE shop WHEN 'tango' THEN 'beta' WHEN 'lima' THEN 'gamma' ELSE shop END AS shop,
       count(*) AS n_offers,
       count(*) FILTER (old_price > listed_price) AS n_promoted,
       avg(1 - listed_price / old_price) FILTER (old_price > listed_price) AS mean_discount,
       max(1 - listed_price / old_price) FILTER (old_price > listed_price) AS max_discount
FROM parse_offer_prices
WHERE shop IS NOT NULL AND listed_price > 0
GROUP BY 1
