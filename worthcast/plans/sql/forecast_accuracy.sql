-- uses: current_tiers, feed_lines
WITH sales AS (
    SELECT customer_id, sum(revenue)::DOUBLE AS actual
    FROM feed_lines
    WHERE is_clean AND invoice_date > (SELECT max(invoice_date) FROM clean_lines)
          AND invoice_date <= (SELECT max(invoice_date) + INTERVAL 3 MONTH FROM clean_lines)
    GROUP BY customer_id
)
SELECT segment, count(*) AS customers, count(actual) AS buyers, sum(predicted_clv) AS predicted_revenue,
       sum(coalesce(actual, 0)) AS actual_revenue, avg(abs(predicted_log - ln(1 + coalesce(actual, 0)))) AS mae_log
FROM current_tiers LEFT JOIN sales USING (customer_id)
GROUP BY segment
