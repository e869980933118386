-- The dated clean lines, each with its side of the cutoff.
-- uses: clean_lines
SELECT *, invoice_date < (SELECT max(invoice_date) - INTERVAL 3 MONTH FROM clean_lines) AS is_past
FROM clean_lines
WHERE invoice_date IS NOT NULL
