-- Every month of a customer from their first purchase to the latest month overall; revenue is null in idle ones.
-- uses: dated_lines
SELECT customer_id, cohort_month, month_start::DATE AS month_start, revenue
FROM (SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month,
             unnest(generate_series(date_trunc('month', min(invoice_date)), (SELECT max(invoice_date) FROM dated_lines),
                                    INTERVAL 1 MONTH)) AS month_start
      FROM dated_lines
      GROUP BY customer_id)
LEFT JOIN (SELECT customer_id, date_trunc('month', invoice_date) AS month_start, sum(revenue) AS revenue
           FROM dated_lines
           GROUP BY ALL) USING (customer_id, month_start)
