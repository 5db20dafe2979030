-- uses: positive_prices
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY run_date, shop) AS n FROM positive_prices)
SELECT run_date, a.shop, b.shop AS other_shop, count(*) AS n_shared,
       count(*) FILTER (a.price < b.price) AS n_cheaper, count(*) FILTER (a.price = b.price) AS n_equal,
       median(a.price / b.price) AS median_ratio, count(*) / (min(a.n) + min(b.n) - count(*)) AS overlap
FROM sized a JOIN sized b USING (run_date, manufacturer, title)
WHERE a.shop != b.shop
GROUP BY ALL
