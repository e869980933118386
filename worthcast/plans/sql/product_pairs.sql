-- uses: clean_lines
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS holders
    FROM (SELECT DISTINCT customer_id || ':' || invoice_no AS basket, stock_code
          FROM clean_lines
          WHERE invoice_no IS NOT NULL AND stock_code <> 'SHIP')
)
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets, a.holders AS baskets_a,
       b.holders AS baskets_b, count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.holders * b.holders) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.holders, b.holders
HAVING count(*) >= 3
