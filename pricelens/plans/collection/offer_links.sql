-- The link in the third cell of each offer table's first body row, null where there is none.
-- uses: current_markup
WITH pages AS (
    SELECT page_key, fetch_id,
           [body FOR body IN regexp_extract_all(
                regexp_replace(html, '(?s)<thead>.*?</thead>', '', 'g'),
                '(?s)<table[^>]* itemprop="offers">(.*?)(?:</table>|$)', 1
            ) IF contains(body, '<tr>')] AS bodies
    FROM current_markup
    WHERE kind = 'offer'
), cells AS (
    SELECT page_key, fetch_id, generate_subscripts(bodies, 1) AS offer_pos,
           string_split(string_split(unnest(bodies), '<tr>')[2], '<td>')[4] AS cell
    FROM pages
)
SELECT page_key AS url, fetch_id, offer_pos::INTEGER AS offer_pos,
       nullif(regexp_extract(cell, '(?s)^<a\b.*?</a>'), '') AS link
FROM cells
