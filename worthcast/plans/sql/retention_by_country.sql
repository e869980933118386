-- uses: training_table
SELECT market AS country, count(*) AS customers, count(*) FILTER (future_clv > 0) AS retained,
       100 * retained / customers AS retention_pct,
       avg(monetary_value) AS mean_monetary_value, avg(future_clv) AS mean_future_clv
FROM training_table
JOIN (SELECT customer_id, market FROM dated_lines WHERE is_past GROUP BY customer_id, market
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(revenue) DESC, market) = 1) USING (customer_id)
GROUP BY market
