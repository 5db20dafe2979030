-- Each page's current copy without comments and scripts, and with the common entities decoded.
-- The four that could pass for markup become the characters 1 to 4 until the text is cut out.
-- The patterns applied to this hold for the sites' usual, unnested layouts, not for any HTML.
-- uses: all_fetches
SELECT kind, page_key, fetch_id,
       array_to_string([
           coalesce(
               MAP {'&lt;': chr(1), '&gt;': chr(2), '&quot;': chr(3), '&#x27;': chr(4),
                    '&nbsp;': chr(160), '&euro;': '€', '&amp;': '&'}[piece],
               chr(try_cast(regexp_extract(piece, '^&#(\d+);$', 1) AS INTEGER)),
               piece
           )
           FOR piece IN regexp_extract_all(
               regexp_replace(decode(body, 'replace'), '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
               '&#?\w+;|&|[^&]+'
           )
       ], '') AS html
FROM all_fetches
WHERE body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, page_key ORDER BY fetched_at DESC, fetch_id DESC) = 1
