-- The raw history with prices at four decimals, and the number of the first cleaning rule that each line breaks.
SELECT *,
       CASE WHEN customer_id IS NULL THEN 1
            WHEN starts_with(invoice_no, 'C') THEN 2
            WHEN coalesce(quantity, 0) <= 0 THEN 3
            WHEN coalesce(unit_price, 0) <= 0 THEN 4 END AS broken_rule
FROM (SELECT * REPLACE (CAST(TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18, 4)) AS DECIMAL(28, 4)) AS unit_price)
      FROM invoice_lines)
