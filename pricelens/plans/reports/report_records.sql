-- The records of all well-named, well-formed report files as lists of fields; row 0 is the header.
-- uses: manufacturer_from_path
WITH files AS (
    SELECT report_date, manufacturer,
           [[if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
             FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^,"])*),', 1)]
            FOR record IN regexp_extract_all(ltrim(file_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')] AS records
    FROM report_files JOIN manufacturer_from_path USING (file_name)
    WHERE report_date IS NOT NULL
)
SELECT report_date, manufacturer, records[1] AS header,
       (generate_subscripts(records, 1) - 1)::INTEGER AS row_no, unnest(records) AS fields
FROM files
WHERE records[1][:4] = ['title', 'SKU', 'Revenue', 'Change (%)']
