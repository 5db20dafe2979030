-- uses: collect_offers, full_run
WITH previous AS (
    SELECT manufacturer, max(run_date) AS previous_date FROM offer_log WHERE run_date < DATE '2024-06-15' GROUP BY ALL
), earlier AS (
    SELECT manufacturer, title, shop, min(price) AS old_price
    FROM offer_log JOIN previous USING (manufacturer)
    WHERE run_date = previous_date AND price > 0
    GROUP BY ALL
), collected AS (
    SELECT manufacturer, title, shop, min(price) AS new_price FROM collect_offers WHERE price > 0 GROUP BY ALL
), counted AS (
    SELECT manufacturer, previous_date, count(old_price) AS n_before, count(new_price) AS n_now,
           count(old_price + new_price) AS n_compared,
           count(*) FILTER (greatest(old_price, new_price) > 3 * least(old_price, new_price)) AS n_jumped
    FROM (SELECT DISTINCT manufacturer FROM manufacturers)
    LEFT JOIN previous USING (manufacturer)
    LEFT JOIN (SELECT * FROM earlier FULL JOIN collected USING (manufacturer, title, shop)) USING (manufacturer)
    GROUP BY ALL
)
SELECT counted.*,
       CASE WHEN n_now = 0 THEN 'empty' WHEN 2 * n_now < n_before THEN 'shrunk'
            WHEN 10 * n_jumped > n_compared THEN 'jumped' ELSE 'passed' END AS verdict,
       if(verdict = 'passed', coalesce(n_rows, 0), 0) AS n_published
FROM counted LEFT JOIN (SELECT manufacturer, count(*) AS n_rows FROM full_run GROUP BY ALL) USING (manufacturer)
