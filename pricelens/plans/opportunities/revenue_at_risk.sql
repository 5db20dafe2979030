-- uses: price_gap, attach_revenue
SELECT manufacturer, count(*) AS n_skus, sum(earned)::BIGINT AS revenue,
       count(*) FILTER (gap < 0) AS n_undercut,
       sum(if(gap < 0, earned, 0))::BIGINT AS undercut_revenue,
       sum(if(gap IS NULL, earned, 0))::BIGINT AS unknown_revenue,
       sum(if(gap < 0, earned * -gap * 0.01, 0)) AS match_cost
FROM (
    SELECT manufacturer, sku, revenue AS earned, min(gap_pct) AS gap
    FROM price_gap JOIN attach_revenue USING (run_date, manufacturer, title)
    WHERE revenue > 0
    GROUP BY ALL
)
GROUP BY ALL
