-- uses: combine_reports
WITH numbers AS (
    SELECT *, try_cast(regexp_extract(revenue_text, '^(-?\d+(\.\d+)?) €$', 1) AS DECIMAL(34, 12)) AS r,
           try_cast(regexp_extract(change_text, '^(-?\d+(\.\d+)?)%$', 1) AS DECIMAL(34, 12)) AS g,
           try_cast(regexp_extract(cell, '^-?\d+(\.\d+)?$') AS DECIMAL(34, 12)) AS p
    FROM (SELECT *, unnest(shops) AS shop, unnest(prices) AS cell FROM combine_reports)
    WHERE cell IS NOT NULL
)
SELECT report_date, manufacturer, row_no, title, nullif(nullif(sku_text, ''), 'Not found') AS sku,
       try_cast(trunc(r) AS BIGINT) AS revenue,
       try_cast(if(abs(g * 1000) % 20 = 5, trunc(g, 2), round(g, 2)) AS DECIMAL(18, 2)) AS gap_pct, shop,
       try_cast(if(abs(p * 1000) % 20 = 5, trunc(p, 2), round(p, 2)) AS DECIMAL(12, 2)) AS price
FROM numbers
