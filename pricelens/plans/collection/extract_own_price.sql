-- uses: own_amounts
SELECT url, rule, price FROM own_amounts
