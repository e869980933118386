-- uses: clean_lines
SELECT customer_id, invoice_no, stock_code, invoice_date, quantity, unit_price::DOUBLE AS unit_price,
       revenue::DOUBLE AS revenue, median_quantity, twice_price::DOUBLE / 2 AS median_price,
       quantity >= 50 * median_quantity AS odd_quantity,
       unit_price >= 25 * twice_price OR 100 * unit_price <= twice_price AS odd_price,
       100 * revenue::DOUBLE / spend::DOUBLE AS customer_share_pct
FROM clean_lines
JOIN (SELECT stock_code, median(quantity) AS median_quantity, median(2 * unit_price) AS twice_price
      FROM clean_lines GROUP BY stock_code) USING (stock_code)
JOIN (SELECT customer_id, sum(revenue) AS spend FROM clean_lines GROUP BY customer_id) USING (customer_id)
WHERE odd_quantity OR odd_price
