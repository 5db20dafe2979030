-- uses: title_tokens
WITH names AS (
    SELECT product_id, sku, len(tokens) AS name_size, unnest(tokens) AS token
    FROM (
        SELECT *, list_distinct(regexp_extract_all(lower(product_name), '[\pL\p{Nd}]+')) AS tokens
        FROM product_catalog
        WHERE sku IS NOT NULL
    )
), best AS (
    SELECT title, sku, count(*) / (size + name_size - count(*)) AS score
    FROM title_tokens JOIN names USING (token)
    GROUP BY title, size, product_id, sku, name_size
    HAVING 10 * count(*) >= 7 * (size + name_size - count(*))
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY score DESC, sku) = 1
)
SELECT * FROM (SELECT DISTINCT title FROM offer_log) LEFT JOIN best USING (title)
