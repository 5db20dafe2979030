-- uses: own_and_rival
SELECT manufacturer, title, own_price, rival_price,
       (own_price + sign(target - own_price) * least(abs(target - own_price), step))::DECIMAL(12, 2) AS new_price,
       new_price != target AS limited
FROM (
    SELECT *, greatest(rival_price - 0.01, 0.01) AS target, trunc(own_price * 0.1, 2) AS step
    FROM own_and_rival
    WHERE run_date = (SELECT max(run_date) FROM offer_log) AND own_price + rival_price IS NOT NULL
)
WHERE new_price != own_price
