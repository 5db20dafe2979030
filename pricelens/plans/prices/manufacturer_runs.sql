-- Each manufacturer's runs in order.
SELECT *, row_number() OVER runs AS run_no, lag(run_date) OVER runs AS previous_date,
       lead(run_date) OVER runs AS next_date
FROM (SELECT DISTINCT manufacturer, run_date FROM offer_log)
WINDOW runs AS (PARTITION BY manufacturer ORDER BY run_date)
