SELECT shop, date_trunc('hour', seen_at) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (coalesce(price, 0) <= 0) AS n_unpriced,
       count(*) FILTER (logged_at > seen_at + INTERVAL 24 HOURS) AS n_late, max(logged_at) AS last_logged_at
FROM offer_log
GROUP BY ALL
