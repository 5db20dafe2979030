-- uses: price_gap
SELECT run_date, manufacturer, title, gap_pct, coalesce(gap_pct::DOUBLE || '%', '') AS gap_text FROM price_gap
