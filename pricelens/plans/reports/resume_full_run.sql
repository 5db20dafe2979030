-- uses: full_run
SELECT manufacturer, if(manufacturer < 'm', 1, 2) AS attempt, count(DISTINCT title) AS n_products,
       count(shop) AS n_rows, count(*) FILTER (is_cheapest) AS n_cheapest,
       sum(price)::DECIMAL(22, 2) AS price_sum
FROM (SELECT DISTINCT manufacturer FROM manufacturers) LEFT JOIN full_run USING (manufacturer)
GROUP BY ALL
