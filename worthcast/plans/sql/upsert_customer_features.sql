-- uses: dated_lines, feed_lines
SELECT customer_id,
       1 + date_sub('day', max(invoice_date), max(max(invoice_date)) OVER ()) AS recency,
       date_sub('day', min(invoice_date), max(invoice_date)) AS tenure_days,
       count(DISTINCT invoice_no) AS frequency,
       sum(revenue)::DOUBLE AS monetary_value,
       monetary_value / count(*) AS aov,
       min(invoice_date) AS first_purchase,
       max(invoice_date) AS last_purchase
FROM (SELECT * FROM dated_lines UNION ALL BY NAME SELECT * FROM feed_lines WHERE is_clean AND invoice_date IS NOT NULL)
GROUP BY customer_id
