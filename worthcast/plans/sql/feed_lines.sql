-- Each feed line once, with exact revenue and whether cleaning keeps it.
SELECT *, quantity * unit_price AS revenue,
       coalesce(customer_id IS NOT NULL AND NOT starts_with(coalesce(invoice_no, ''), 'C')
                AND quantity > 0 AND unit_price > 0, false) AS is_clean
FROM (SELECT DISTINCT * REPLACE (
          CAST(TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18, 4)) AS DECIMAL(28, 4)) AS unit_price)
      FROM invoice_feed)
