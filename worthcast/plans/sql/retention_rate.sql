-- uses: training_table
SELECT count(*) AS customers, count(*) FILTER (future_clv > 0) AS retained,
       100 * retained / nullif(customers, 0) AS retention_pct, 100 - retention_pct AS lapsed_pct
FROM training_table
