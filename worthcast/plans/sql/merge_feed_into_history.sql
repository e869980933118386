-- uses: priced_lines, feed_lines
SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS invoice_month,
       count(*) FILTER (line_id IS NULL) AS history_lines, count(line_id) AS feed_lines,
       count(*) FILTER (is_clean) AS clean_lines, coalesce(sum(revenue) FILTER (is_clean), 0)::DOUBLE AS revenue
FROM (SELECT line_id, invoice_date, is_clean, revenue FROM feed_lines
      UNION ALL SELECT NULL, invoice_date, broken_rule IS NULL, quantity * unit_price FROM priced_lines)
GROUP BY ALL
