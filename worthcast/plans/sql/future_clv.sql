-- uses: dated_lines
SELECT customer_id, sum(revenue)::DOUBLE AS future_clv,
       customer_id IN (SELECT customer_id FROM dated_lines WHERE is_past) AS has_past
FROM dated_lines
WHERE NOT is_past
GROUP BY customer_id
