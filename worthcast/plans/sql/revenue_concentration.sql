-- uses: clean_lines
SELECT customer_id, total::DOUBLE AS revenue, row_number() OVER best_first AS revenue_rank,
       100 * revenue_rank / count(*) OVER () AS customer_pct,
       100 * sum(total) OVER best_first / sum(total) OVER () AS cumulative_pct
FROM (SELECT customer_id, sum(revenue) AS total FROM clean_lines GROUP BY customer_id)
WINDOW best_first AS (ORDER BY total DESC, customer_id)
