-- uses: dated_lines
SELECT max(invoice_date) AS latest_date,
       max(invoice_date) - INTERVAL 3 MONTH AS cutoff_date,
       max(invoice_date) FILTER (is_past) + INTERVAL 1 DAY AS snapshot_date,
       (SELECT count(*) FROM clean_lines) AS clean_lines,
       count(*) FILTER (is_past) AS past_lines,
       count(*) FILTER (NOT is_past) AS future_lines,
       (SELECT count(*) FROM clean_lines WHERE invoice_date IS NULL) AS undated_lines
FROM dated_lines
