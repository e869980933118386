-- uses: dated_lines
SELECT if(is_past, 'past', 'future') AS time_window, customer_id, invoice_no, stock_code, invoice_date,
       revenue::DOUBLE AS revenue
FROM dated_lines
