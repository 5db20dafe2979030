-- uses: positive_prices
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY shop ORDER BY run_date) AS run_no FROM positive_prices
), links AS (
    SELECT shop, later.run_date, count(earlier.price) AS n_matched,
           coalesce(geomean(later.price / earlier.price), 1) AS link_ratio
    FROM numbered later
    LEFT JOIN (SELECT * REPLACE (run_no + 1 AS run_no) FROM numbered) earlier
        USING (manufacturer, title, shop, run_no)
    GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY shop ORDER BY run_date) AS trend_index FROM links
