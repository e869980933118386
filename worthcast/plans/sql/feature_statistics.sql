-- uses: training_table
WITH cells AS (
    SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS deviation
    FROM (SELECT unnest(['recency', 'frequency', 'monetary_value', 'aov', 'tenure_days', 'future_clv',
                         'future_clv_log']) AS column_name,
                 unnest([recency, frequency, monetary_value, aov, tenure_days, future_clv, future_clv_log]) AS x
          FROM training_table)
)
SELECT column_name, count(*) AS customers, count(*) FILTER (x = 0) AS zeros, min(x) AS min_value,
       median(x) AS median_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS stddev_value,
       CASE WHEN min(x) < max(x) THEN avg(deviation ** 3) / stddev_pop(x) ** 3 END AS skew
FROM cells
GROUP BY column_name
