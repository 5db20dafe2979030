WITH cells AS (
    SELECT 'operation_lines' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_lines) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL SELECT 'sale_operations', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sale_operations) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL SELECT 'product_catalog', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_catalog) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL SELECT 'operation_types', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_types) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL SELECT 'partners', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM partners) UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
)
SELECT table_name, name AS column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(DISTINCT cell) AS n_distinct,
       sum(if(name IN ('quantity', 'unit_price'), cell, NULL)::DECIMAL(38, 4)) AS total
FROM cells
GROUP BY ALL
