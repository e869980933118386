-- uses: clean_lines
SELECT customer_id, count(*) AS line_count, sum(revenue)::DOUBLE AS revenue,
       count(*) FILTER (copy_no > 1) AS extra_lines,
       (sum(revenue) FILTER (copy_no > 1))::DOUBLE AS extra_revenue,
       100 * extra_revenue / sum(revenue) AS extra_pct
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code, description, quantity, invoice_date,
                                                unit_price, customer_id, country) AS copy_no
      FROM clean_lines)
GROUP BY customer_id
HAVING extra_lines > 0
