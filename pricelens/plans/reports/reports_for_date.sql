SELECT file_name,
       nullif(regexp_extract(file_name, '(?s)^price_report_(.*) 2023-12-02\.csv$', 1), '') AS manufacturer,
       '2023-12' AS month_stamp, strlen(file_text) AS n_bytes
FROM report_files
WHERE file_name LIKE '%2023-12-02%.csv'
