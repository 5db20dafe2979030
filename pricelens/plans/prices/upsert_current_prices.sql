SELECT manufacturer, title, shop, price, url, seen_at, min(seen_at) OVER series AS first_seen_at
FROM offer_log
WINDOW series AS (PARTITION BY manufacturer, title, shop)
QUALIFY row_number() OVER (series ORDER BY seen_at DESC, price NULLS LAST, url) = 1
