-- uses: feed_lines
WITH timely AS (
    SELECT * FROM feed_lines WHERE sent_at BETWEEN invoice_date - INTERVAL 168 HOUR AND invoice_date + INTERVAL 168 HOUR
)
SELECT sale.line_id AS sale_line_id, cancel.line_id AS cancel_line_id, customer_id, stock_code,
       date_sub('minute', sale.invoice_date, cancel.invoice_date) AS minutes_after, sale.revenue::DOUBLE AS sale_revenue
FROM timely AS sale JOIN timely AS cancel USING (customer_id, stock_code)
WHERE sale.is_clean AND starts_with(cancel.invoice_no, 'C')
      AND cancel.invoice_date BETWEEN sale.invoice_date AND sale.invoice_date + INTERVAL 24 HOUR
