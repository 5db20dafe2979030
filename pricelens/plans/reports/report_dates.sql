SELECT DISTINCT run_date, make_date(year(run_date), 1, 1) AS year_start,
       strftime(run_date, '%Y-%m-%d') AS day_stamp, strftime(run_date, '%Y-%m') AS month_stamp
FROM offer_log
