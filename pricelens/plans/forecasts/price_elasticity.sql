-- uses: joined_lines
WITH weeks AS (
    SELECT product_id, sum(quantity)::DOUBLE AS demand, sum(amount) / sum(quantity) AS price
    FROM joined_lines
    WHERE kind = 'sale' AND op_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY product_id, date_trunc('week', op_date)
), fits AS (
    SELECT product_id, count(*)::INTEGER AS n_weeks, regr_slope(ln(demand), ln(price)) AS slope,
           regr_intercept(ln(demand), ln(price)) AS constant
    FROM weeks
    GROUP BY ALL
    HAVING count(*) >= 8 AND max(price) > (1.05 + 1e-12) * min(price)
)
SELECT product_id, n_weeks, if(abs(slope) <= 1e-9, 0, slope) AS elasticity,
       if(abs(constant) <= 1e-9, 0, constant) AS intercept
FROM fits
