-- uses: title_tokens
SELECT a.title AS title_a, b.title AS title_b, count(*) / (a.size + b.size - count(*)) AS score
FROM title_tokens a JOIN title_tokens b ON a.token = b.token AND a.title < b.title
GROUP BY a.title, a.size, b.title, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
