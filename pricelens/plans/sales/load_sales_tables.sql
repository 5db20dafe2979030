-- A true copy has the control totals of its source.
-- uses: scan_sales
SELECT * FROM scan_sales
