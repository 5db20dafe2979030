-- uses: split_lines, price_gap, lookup_sku
WITH products AS (
    SELECT run_date, product_id, sku, sum(sold_amount) - sum(returned_amount) AS net_revenue
    FROM split_lines
    JOIN (SELECT DISTINCT run_date FROM offer_log) ON op_date BETWEEN date_trunc('year', run_date) AND run_date
    GROUP BY ALL
), revenues AS (
    SELECT run_date, sku, try_cast(trunc(sum(net_revenue)) AS BIGINT) AS revenue FROM products GROUP BY ALL
)
SELECT run_date AS report_date, manufacturer, title,
       (row_number() OVER (
           PARTITION BY run_date, manufacturer ORDER BY revenue DESC NULLS LAST, title
       ))::INTEGER AS position,
       sku, revenue, own_price, cheapest_shop, gap_pct
FROM price_gap LEFT JOIN lookup_sku USING (title) LEFT JOIN revenues USING (run_date, sku)
