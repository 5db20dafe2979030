-- uses: extract_offers
WITH numbers AS (
    SELECT *,
           [try_cast(translate(regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',' || chr(160), '.')
                     AS DECIMAL(30, 15))
            FOR piece IN string_split(price_text, '€')] AS amounts
    FROM extract_offers
), rounded AS (
    SELECT *,
           [try_cast(if(abs(n * 1000) % 20 = 5, trunc(n, 2), round(n, 2)) AS DECIMAL(12, 2))
            FOR n IN amounts] AS prices
    FROM numbers
)
SELECT url, offer_pos, shop, href, prices[-2] AS listed_price, prices[-3] AS old_price FROM rounded
