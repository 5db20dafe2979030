-- uses: report_records
SELECT report_date, manufacturer, row_no, fields[1] AS title, fields[2] AS sku_text,
       fields[3] AS revenue_text, fields[4] AS change_text, shops,
       [nullif(fields[4 + list_position(header[5:], shop)], '') FOR shop IN shops] AS prices
FROM report_records
JOIN (
    SELECT report_date, list_sort(list_distinct(flatten(list(header[5:])))) AS shops
    FROM report_records
    WHERE row_no = 0
    GROUP BY ALL
) USING (report_date)
WHERE row_no > 0 AND len(fields) = len(header)
