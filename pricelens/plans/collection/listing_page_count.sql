-- uses: current_markup
SELECT page_key AS url,
       coalesce(nullif(try_cast(regexp_extract(href, 'page=([0-9]+)', 1) AS INTEGER), 0), 1) AS page_count
FROM (
    SELECT page_key, regexp_extract(html, '<a title="paskutinis puslapis" href="([^"]*)"', 1) AS href
    FROM current_markup
    WHERE kind = 'listing'
)
