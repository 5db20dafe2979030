-- The three measures by which products are segmented.
-- uses: own_and_rival
SELECT manufacturer, title, avg((rival_price < own_price)::INTEGER) AS undercut_share,
       avg((rival_price > own_price)::INTEGER) AS lead_share,
       avg(least(abs(rival_price - own_price) / own_price, 1)) AS mean_distance
FROM own_and_rival
WHERE own_price + rival_price IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3
