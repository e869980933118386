-- uses: training_table
WITH cells AS (
    SELECT *, rank() OVER (PARTITION BY place ORDER BY round(x, 8))
              + (count(*) OVER (PARTITION BY place, round(x, 8)) - 1) / 2 AS mean_rank
    FROM (SELECT customer_id, unnest(range(6)) AS place,
                 unnest(['recency', 'frequency', 'monetary_value', 'aov', 'tenure_days', 'future_clv_log']) AS name,
                 unnest([recency, frequency, monetary_value, aov, tenure_days, future_clv_log]) AS x
          FROM training_table)
)
SELECT a.name AS column_a, b.name AS column_b,
       nullif(corr(a.x, b.x), 'nan') AS pearson, nullif(corr(a.mean_rank, b.mean_rank), 'nan') AS spearman
FROM cells AS a JOIN cells AS b ON a.customer_id = b.customer_id AND a.place < b.place
GROUP BY ALL
