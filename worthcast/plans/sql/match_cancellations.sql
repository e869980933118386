-- uses: clean_lines
SELECT cancel.invoice_no AS cancel_no, cancel.customer_id, cancel.stock_code, cancel.quantity,
       cancel.invoice_date AS cancelled_at, sale.invoice_no AS sale_no, sale.invoice_date AS sold_at,
       date_sub('day', sale.invoice_date, cancel.invoice_date) AS days_after
FROM (SELECT *, row_number() OVER () AS line_no FROM invoice_lines WHERE starts_with(invoice_no, 'C')) AS cancel
LEFT JOIN clean_lines AS sale
    ON sale.customer_id = cancel.customer_id AND sale.stock_code = cancel.stock_code
       AND sale.invoice_date <= cancel.invoice_date
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY sale.invoice_date DESC, sale.invoice_no DESC NULLS LAST) = 1
