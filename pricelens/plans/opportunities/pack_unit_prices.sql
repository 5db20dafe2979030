-- uses: own_and_rival
WITH split AS (
    SELECT *, regexp_split_to_array(lower(title), '[\s\pZ\x0b\x{85}]+') AS words
    FROM own_and_rival
    WHERE run_date = (SELECT max(run_date) FROM offer_log)
), sized AS (
    SELECT *,
           list_filter(
               list_transform(words, lambda word, i: CASE
                   WHEN regexp_full_match(word, '[0-9]+([.,][0-9]+)?(ml|g)|n[0-9]+') THEN word
                   WHEN regexp_full_match(word, '[0-9]+([.,][0-9]+)?') AND words[i + 1] IN ('ml', 'g')
                       THEN word || words[i + 1]
               END),
               lambda found: found IS NOT NULL
           )[-1] AS size
    FROM split
)
SELECT manufacturer, title, replace(trim(size, 'nmlg'), ',', '.')::DOUBLE AS pack_size,
       if(size LIKE 'n%', 'piece', ltrim(size, '0123456789.,')) AS pack_unit,
       own_price / pack_size AS own_per_unit, rival_price / pack_size AS rival_per_unit
FROM sized
WHERE pack_size > 0
