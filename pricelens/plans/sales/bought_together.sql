-- uses: joined_lines
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT operation_id, product_id FROM joined_lines WHERE kind = 'sale' AND quantity > 0)
)
SELECT *, n_both * (SELECT count(DISTINCT operation_id) FROM members) / (n_a * n_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM members a JOIN members b ON a.operation_id = b.operation_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
