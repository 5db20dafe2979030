-- uses: backfill_reports
SELECT report_date, manufacturer, title, sku, revenue, position
FROM backfill_reports
WHERE report_date = (SELECT max(run_date) FROM offer_log)
