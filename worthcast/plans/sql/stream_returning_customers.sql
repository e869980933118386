-- uses: dated_lines, feed_lines
SELECT customer_id, last_seen, min(invoice_date) AS returned_at,
       date_sub('day', last_seen, min(invoice_date)) AS days_away, sum(revenue)::DOUBLE AS revenue_since
FROM feed_lines
JOIN (SELECT customer_id, max(invoice_date) AS last_seen FROM dated_lines GROUP BY customer_id) USING (customer_id)
WHERE is_clean AND invoice_date > last_seen
GROUP BY customer_id, last_seen
