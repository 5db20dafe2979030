-- uses: offer_links
SELECT url, fetch_id, count(*)::INTEGER AS n_offers FROM offer_links GROUP BY ALL
