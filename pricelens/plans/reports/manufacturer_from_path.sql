SELECT file_name, nullif(parts.name, '') AS manufacturer, try_cast(parts.stamp AS DATE) AS report_date
FROM (
    SELECT file_name,
           regexp_extract(file_name, '(?s)^price_report_(.+) (\d{4}-\d\d-\d\d)\.csv$', ['name', 'stamp']) AS parts
    FROM report_files
)
