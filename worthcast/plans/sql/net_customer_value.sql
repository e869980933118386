-- uses: clean_lines
SELECT customer_id, sum(sold)::DOUBLE AS gross_revenue, sum(cancelled)::DOUBLE AS cancelled_value,
       sum(sold - cancelled)::DOUBLE AS net_revenue, 100 * sum(cancelled) / nullif(sum(sold), 0) AS cancelled_pct
FROM (SELECT customer_id, revenue AS sold, 0 AS cancelled FROM clean_lines
      UNION ALL
      SELECT customer_id, 0, abs(quantity * unit_price) FROM priced_lines
      WHERE broken_rule = 2 AND quantity <> 0 AND unit_price > 0)
GROUP BY customer_id
