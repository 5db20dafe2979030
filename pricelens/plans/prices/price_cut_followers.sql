-- uses: positive_prices
WITH runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no FROM (SELECT DISTINCT run_date FROM offer_log)
), numbered AS (
    SELECT * FROM positive_prices JOIN runs USING (run_date)
), moves AS (
    SELECT manufacturer, title, shop, later.run_no, later.price < earlier.price AS cut
    FROM numbered earlier JOIN numbered later USING (manufacturer, title, shop)
    WHERE later.run_no = earlier.run_no + 1
)
SELECT led.shop AS leader, answer.shop AS follower, count(*) AS n_chances,
       count(*) FILTER (answer.cut) AS n_followed, avg(answer.cut::INTEGER) AS follow_rate
FROM moves led JOIN moves answer USING (manufacturer, title)
WHERE led.cut AND answer.run_no = led.run_no + 1 AND answer.shop != led.shop
GROUP BY ALL
