-- Whether each product that is comparable in the last two runs was undercut in each.
-- uses: own_and_rival
WITH runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date DESC) AS age
    FROM (SELECT DISTINCT run_date FROM offer_log)
)
SELECT manufacturer, title,
       bool_or(rival_price < own_price) FILTER (age = 2) AS was_undercut,
       bool_or(rival_price < own_price) FILTER (age = 1) AS is_undercut
FROM own_and_rival JOIN runs USING (run_date)
GROUP BY ALL
HAVING was_undercut IS NOT NULL AND is_undercut IS NOT NULL
