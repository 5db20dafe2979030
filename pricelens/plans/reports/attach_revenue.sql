-- uses: rank_report
SELECT report_date AS run_date, manufacturer, title, sku, revenue FROM rank_report
