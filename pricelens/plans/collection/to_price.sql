-- uses: own_amounts
SELECT url, amount, price FROM own_amounts WHERE rule IS NOT NULL
