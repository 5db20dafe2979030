-- uses: current_markup
WITH pages AS (
    SELECT page_key,
           regexp_extract_all(html, '(?is)<td class="?vp_list_title"?>(.*?)</?(?:td|tr|table)\b', 1) AS cells
    FROM current_markup
    WHERE kind = 'listing'
), cells AS (
    SELECT page_key, generate_subscripts(cells, 1) AS pos,
           regexp_extract_all(unnest(cells), '(?is)<a\b.*?</a>|<b>.*?</b>|<span.*?</span>|<div.*?</div>') AS children
    FROM pages
)
SELECT page_key AS page_url, pos::INTEGER AS pos,
       regexp_replace(
           translate(regexp_replace(array_to_string(children, ''), '<[^>]*>', '', 'g'),
                     chr(1) || chr(2) || chr(3) || chr(4), '<>"'''),
           '^[\s\pZ]+|[\s\pZ]+$', '', 'g'
       ) AS title,
       [regexp_extract(child, '(?i)href=["'']([^"'']*)', 1)
        FOR child IN children IF regexp_matches(child, '(?i)^<a\b[^>]* href=')][1] AS url
FROM cells
