SELECT *, NULL::BIGINT AS correction_id
FROM invoice_lines ANTI JOIN invoice_corrections USING (invoice_no)
UNION ALL
SELECT invoice_no, item.stock_code, item.description, item.quantity, invoice_date, item.unit_price, customer_id, country,
       correction_id
FROM (SELECT *, unnest(new_lines) AS item
      FROM (SELECT * FROM invoice_corrections
            QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY issued_at DESC, correction_id DESC) = 1)
      WHERE NOT is_void)
WHERE item IS NOT NULL
