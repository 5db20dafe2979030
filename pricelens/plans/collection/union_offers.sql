-- uses: collect_offers
SELECT manufacturer, title, url, shop, price FROM collect_offers
