-- uses: clean_lines
SELECT customer_id, invoice_no, min(invoice_date) AS invoice_date, count(*) AS line_count,
       count(DISTINCT stock_code) AS products, sum(quantity)::BIGINT AS units, sum(revenue)::DOUBLE AS revenue
FROM clean_lines
WHERE invoice_no IS NOT NULL
GROUP BY customer_id, invoice_no
