-- The first of the three price locations that holds an amount on each of the own shop's pages.
-- uses: current_markup
WITH parts AS (
    SELECT page_key,
           regexp_extract(html, '(?s)<div class="product-info-main">.*?<div><span>(.*?)</div>', 1) AS block,
           [regexp_extract(items, '(?s)<li class="item product product-item">.*?</li>')
            FOR items IN regexp_extract_all(html, '(?s)<[ou]l>.*?</[ou]l>')] AS first_results
    FROM current_markup
    WHERE kind = 'shop'
), locations AS (
    SELECT page_key, [
        regexp_extract_all(block, '^<span[^>]*><span[^>]*>[^<]*</span><span data-price-amount="([^"]*)"', 1)[1],
        regexp_extract_all(block, '^<span data-price-amount="([^"]*)"', 1)[1],
        regexp_extract_all(array_to_string(first_results, ''),
                           '<div><span><span><span[^>]*>[^<]*</span><span data-price-amount="([^"]*)"', 1)[1]
    ] AS found
    FROM parts
)
SELECT page_key AS url, list_position([f IS NOT NULL FOR f IN found], true) AS rule, found[rule] AS amount,
       try_cast(trim(amount) AS DECIMAL(30, 15)) AS n,
       try_cast(if(abs(n * 1000) % 20 = 5, trunc(n, 2), round(n, 2)) AS DECIMAL(12, 2)) AS price
FROM locations
