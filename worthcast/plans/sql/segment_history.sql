-- uses: baseline_scores, rolling_training_tables
WITH scores AS (
    SELECT customer_id, cutoff_date,
           exp((SELECT intercept FROM least_squares)
               + list_dot_product((SELECT weights FROM least_squares),
                                  [recency, frequency, monetary_value, aov, tenure_days])) - 1 AS score
    FROM rolling_training_tables
), runs AS (
    SELECT customer_id, cutoff_date,
           ['Low', 'Mid', 'High', 'VIP'][1 + len([edge FOR edge IN edges IF edge < score])] AS segment
    FROM scores
    JOIN (SELECT cutoff_date, quantile_cont(score, [0.25, 0.5, 0.75]) AS edges FROM scores GROUP BY ALL) USING (cutoff_date)
)
SELECT customer_id, cutoff_date AS valid_from,
       lead(cutoff_date) OVER (PARTITION BY customer_id ORDER BY cutoff_date) AS valid_to,
       segment, valid_to IS NULL AS is_current
FROM (SELECT * FROM runs
      QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY customer_id ORDER BY cutoff_date))
