-- uses: price_gap, manufacturer_runs
WITH states AS (
    SELECT *, coalesce(own_price > min_price, false) AS undercut FROM price_gap
), old AS (
    SELECT next_date AS run_date, manufacturer, title, gap_pct, undercut
    FROM states JOIN manufacturer_runs USING (manufacturer, run_date)
)
SELECT run_date, manufacturer, title, previous_date,
       CASE WHEN old.undercut IS NULL THEN 'added'
            WHEN states.undercut IS NULL THEN 'removed'
            WHEN states.undercut AND NOT old.undercut THEN 'now_undercut'
            WHEN old.undercut AND NOT states.undercut THEN 'no_longer_undercut'
            WHEN old.gap_pct IS DISTINCT FROM states.gap_pct THEN 'gap_moved' END AS change_kind,
       old.gap_pct AS old_gap_pct, states.gap_pct AS new_gap_pct
FROM states
FULL JOIN old USING (run_date, manufacturer, title)
JOIN manufacturer_runs USING (manufacturer, run_date)
WHERE previous_date IS NOT NULL AND change_kind IS NOT NULL
