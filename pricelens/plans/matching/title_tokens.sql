-- One row per distinct title and token, with the title's number of tokens.
SELECT title, len(tokens) AS size, unnest(tokens) AS token
FROM (
    SELECT title, list_distinct(regexp_extract_all(lower(title), '[\pL\p{Nd}]+')) AS tokens
    FROM (SELECT DISTINCT title FROM offer_log)
)
