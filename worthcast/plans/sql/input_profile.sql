WITH cells AS (
    SELECT 'invoice_no' AS column_name, invoice_no AS content, true AS is_text FROM invoice_lines
    UNION ALL SELECT 'stock_code', stock_code, true FROM invoice_lines
    UNION ALL SELECT 'description', description, true FROM invoice_lines
    UNION ALL SELECT 'quantity', quantity::VARCHAR, false FROM invoice_lines
    UNION ALL SELECT 'invoice_date', invoice_date::VARCHAR, false FROM invoice_lines
    UNION ALL SELECT 'unit_price', CASE WHEN unit_price = 0 THEN '0' WHEN NOT isnan(unit_price) THEN unit_price::VARCHAR END,
                     false FROM invoice_lines
    UNION ALL SELECT 'customer_id', customer_id::VARCHAR, false FROM invoice_lines
    UNION ALL SELECT 'country', country, true FROM invoice_lines
)
SELECT column_name, count(is_text) AS row_count, count(is_text) - count(content) AS missing_count,
       count(*) FILTER (is_text AND trim(content, ' ') = '') AS blank_count,
       count(DISTINCT content) AS distinct_count,
       (max(length(content)) FILTER (is_text))::INT AS max_length
FROM unnest(['invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date', 'unit_price', 'customer_id',
             'country']) AS names(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
