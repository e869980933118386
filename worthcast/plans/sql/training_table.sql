-- uses: future_clv
SELECT features.*, coalesce(future.future_clv, 0) AS future_clv, ln(1 + coalesce(future.future_clv, 0)) AS future_clv_log
FROM (SELECT customer_id,
             1 + date_sub('day', max(invoice_date), max(max(invoice_date)) OVER ()) AS recency,
             date_sub('day', min(invoice_date), max(invoice_date)) AS tenure_days,
             count(DISTINCT invoice_no) AS frequency,
             sum(revenue)::DOUBLE AS monetary_value,
             monetary_value / count(*) AS aov
      FROM dated_lines
      WHERE is_past
      GROUP BY customer_id) AS features
LEFT JOIN future_clv AS future USING (customer_id)
