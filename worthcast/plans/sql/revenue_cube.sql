-- uses: clean_lines
SELECT coalesce(label, 'ALL') AS invoice_month, coalesce(market, 'ALL') AS country, count(*) AS line_count,
       sum(revenue)::DOUBLE AS revenue, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id || ':' || invoice_no) AS invoices, sum(revenue) / nullif(invoices, 0) AS order_value
FROM (SELECT *, coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS label FROM clean_lines)
GROUP BY CUBE (label, market)
HAVING count(*) > 0
