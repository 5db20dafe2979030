SELECT DISTINCT manufacturer, title, rival.shop, own.seen_at AS own_seen_at, own.price AS own_price,
       rival.seen_at AS rival_seen_at, rival.price AS rival_price
FROM offer_log own JOIN offer_log rival USING (manufacturer, title)
WHERE own.shop = 'home' AND rival.shop != 'home' AND rival.price > 0 AND rival.price < 0.95 * own.price
  AND rival.seen_at BETWEEN own.seen_at - INTERVAL 10 MINUTES AND own.seen_at + INTERVAL 10 MINUTES
