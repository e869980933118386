-- uses: dated_lines
SELECT customer_id,
       1 + date_sub('day', max(invoice_date), max(max(invoice_date)) OVER ()) AS recency,
       date_sub('day', min(invoice_date), max(invoice_date)) AS tenure_days,
       count(DISTINCT invoice_no) AS frequency,
       sum(revenue)::DOUBLE AS monetary_value,
       monetary_value / count(*) AS aov,
       monetary_value / nullif(frequency, 0) AS aov_order
FROM dated_lines
GROUP BY customer_id
